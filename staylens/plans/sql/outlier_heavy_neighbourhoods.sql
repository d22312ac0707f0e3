-- Neighbourhoods with more than 20 listings ranked by their share of price outliers.
WITH {master}, g AS (
    SELECT neighbourhood_cleansed, count(*) FILTER (WHERE price_is_outlier) AS n_outliers, count(*) AS n_listings,
           round(100.0 * count(*) FILTER (WHERE price_is_outlier) / count(*), 1) AS pct_outliers
    FROM master GROUP BY 1 HAVING count(*) > 20
)
SELECT row_number() OVER (ORDER BY pct_outliers DESC, neighbourhood_cleansed)::INTEGER AS rank_no,
       neighbourhood_cleansed, n_outliers, n_listings, pct_outliers
FROM g ORDER BY rank_no LIMIT 10
