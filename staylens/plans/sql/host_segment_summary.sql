-- Host segments by listings counted on master rows.
WITH {master}, sizes AS (SELECT host_id, count(*) AS s FROM master GROUP BY host_id)
SELECT CASE WHEN s = 1 THEN 'Single listing' WHEN s <= 5 THEN 'Small operator (2-5)'
            ELSE 'Professional operator (6+)' END AS host_segment,
       count(*) AS n_listings, round_even(median(price_clean), 2) AS median_price,
       round_even(avg(occupancy_rate), 2) AS avg_occupancy
FROM master JOIN sizes USING (host_id) GROUP BY 1 ORDER BY 1
