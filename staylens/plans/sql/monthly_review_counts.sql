-- Raw reviews per month on a consecutive month spine.
WITH m AS (
    SELECT date_trunc('month', TRY_CAST(date AS DATE))::DATE AS month_start, count(*) AS n
    FROM reviews WHERE TRY_CAST(date AS DATE) IS NOT NULL GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM m
)
SELECT s.month_start, coalesce(m.n, 0)::BIGINT AS n_reviews
FROM spine s LEFT JOIN m USING (month_start) ORDER BY 1
