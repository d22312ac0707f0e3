-- Booked-or-blocked share per calendar month, years pooled.
WITH {master}, fact AS (
    SELECT DISTINCT c.listing_id, c.date, c.available, TRY_CAST(NULLIF(regexp_replace(c.price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price
    FROM calendar c WHERE c.listing_id IN (SELECT id FROM master)
)
SELECT month(TRY_CAST(date AS DATE))::INTEGER AS month, monthname(TRY_CAST(date AS DATE)) AS month_name,
       avg(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked_rate, count(*) AS n_nights
FROM fact WHERE TRY_CAST(date AS DATE) IS NOT NULL GROUP BY 1, 2 ORDER BY 1
