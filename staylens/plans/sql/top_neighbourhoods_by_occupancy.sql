-- The ten neighbourhoods with the highest mean occupancy, ranked after rounding.
WITH {master}, g AS (
    SELECT neighbourhood_cleansed, round(avg(occupancy_rate), 3) AS avg_occupancy_rate, count(*) AS n_listings
    FROM master GROUP BY 1
)
SELECT row_number() OVER (ORDER BY avg_occupancy_rate DESC NULLS LAST, neighbourhood_cleansed)::INTEGER AS rank_no,
       neighbourhood_cleansed, avg_occupancy_rate, n_listings
FROM g ORDER BY rank_no LIMIT 10
