-- Booked-or-blocked share of weekend and weekday nights over the daily fact.
WITH {master}, fact AS (
    SELECT DISTINCT c.listing_id, c.date, c.available, TRY_CAST(NULLIF(regexp_replace(c.price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price
    FROM calendar c WHERE c.listing_id IN (SELECT id FROM master)
)
SELECT isodow(TRY_CAST(date AS DATE)) >= 6 AS is_weekend,
       round(avg(CASE WHEN available = 'f' THEN 1 ELSE 0 END), 3) AS booked_rate, count(*) AS n_observations
FROM fact WHERE TRY_CAST(date AS DATE) IS NOT NULL GROUP BY 1 ORDER BY 1
