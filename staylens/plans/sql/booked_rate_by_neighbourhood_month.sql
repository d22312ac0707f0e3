-- Booked-or-blocked night share per neighbourhood and calendar month.
WITH {master}, fact AS (
    SELECT DISTINCT c.listing_id, c.date, c.available, TRY_CAST(NULLIF(regexp_replace(c.price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price
    FROM calendar c WHERE c.listing_id IN (SELECT id FROM master)
)
SELECT m.neighbourhood_cleansed, month(TRY_CAST(f.date AS DATE))::INTEGER AS month, count(*) AS n_nights,
       count(*) FILTER (WHERE f.available = 'f') AS n_booked,
       count(*) FILTER (WHERE f.available = 'f') / count(*) AS booked_rate
FROM fact f JOIN master m ON m.id = f.listing_id
WHERE TRY_CAST(f.date AS DATE) IS NOT NULL GROUP BY 1, 2
