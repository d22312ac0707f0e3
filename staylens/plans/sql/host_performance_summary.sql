-- Per host: portfolio, segment, superhost status of the least-id listing, rating, occupancy, revenue.
WITH {master}
SELECT host_id, count(*) AS n_listings,
       CASE WHEN count(*) = 1 THEN 'Single listing' WHEN count(*) <= 5 THEN 'Small operator (2-5)'
            ELSE 'Professional operator (6+)' END AS host_segment,
       CASE arg_min_null(host_is_superhost, id) WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
       avg(review_scores_rating) AS avg_rating, avg(occupancy_rate) AS avg_occupancy,
       sum(estimated_annual_revenue) AS total_revenue, sum(review_count_computed)::BIGINT AS total_reviews,
       median(price_clean) AS median_price
FROM master GROUP BY host_id
