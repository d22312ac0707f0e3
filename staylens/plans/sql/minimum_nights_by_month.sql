-- Mean minimum stay per calendar month, years pooled, over the raw calendar.
SELECT month(TRY_CAST(date AS DATE))::INTEGER AS month, avg(minimum_nights) AS avg_min_nights, count(*) AS n_rows
FROM calendar WHERE minimum_nights IS NOT NULL AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY 1 ORDER BY 1
