-- Average snapshot price by room type and superhost status (host from its least listing id).
WITH {master}, host AS (
    SELECT host_id, CASE arg_min_null(host_is_superhost, id) WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost
    FROM master GROUP BY host_id
)
SELECT m.room_type, h.host_is_superhost, round(avg(m.price_clean), 2) AS avg_price, count(*) AS n_listings
FROM master m JOIN host h USING (host_id)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
