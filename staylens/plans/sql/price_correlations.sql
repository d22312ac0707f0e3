-- Pearson r of price with distance and tenure.
WITH {master}
SELECT 'distance_from_centre_km' AS x_column,
       count(*) FILTER (WHERE price_clean IS NOT NULL AND distance_from_centre_km IS NOT NULL) AS n_pairs,
       corr(price_clean, distance_from_centre_km) AS r FROM master
UNION ALL
SELECT 'host_tenure_years', count(*) FILTER (WHERE price_clean IS NOT NULL AND host_tenure_years IS NOT NULL),
       corr(price_clean, host_tenure_years) FROM master
