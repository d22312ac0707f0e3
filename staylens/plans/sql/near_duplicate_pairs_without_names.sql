-- Pairs of one host at one printf-rounded location with equal room type text and parsed price.
WITH {master}, b AS (
    SELECT id, host_id, printf('%.4f', latitude) AS la, printf('%.4f', longitude) AS lo, room_type AS rt, price_clean AS p
    FROM priced WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND room_type IS NOT NULL AND price_clean IS NOT NULL
)
SELECT a.host_id, a.id AS listing_id_a, c.id AS listing_id_b, NULL::DOUBLE AS name_similarity
FROM b a JOIN b c ON a.host_id = c.host_id AND a.la = c.la AND a.lo = c.lo AND a.rt = c.rt AND a.p = c.p AND a.id < c.id
