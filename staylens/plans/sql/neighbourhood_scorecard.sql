-- One market scorecard row per neighbourhood.
WITH {master}, fact AS (
    SELECT DISTINCT c.* FROM calendar c WHERE c.listing_id IN (SELECT id FROM master)
), nights AS (
    SELECT m.neighbourhood_cleansed, avg(CASE WHEN f.available = 'f' THEN 1 ELSE 0 END) AS booked_rate
    FROM fact f JOIN master m ON m.id = f.listing_id GROUP BY 1
)
SELECT m.neighbourhood_cleansed, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
       median(price_clean) AS median_price, avg(review_scores_rating) AS avg_rating,
       avg(occupancy_rate) AS avg_occupancy, sum(estimated_annual_revenue) AS total_revenue,
       100.0 * count(*) FILTER (WHERE price_is_outlier) / count(*) AS pct_price_outliers,
       median(days_since_last_review)::DOUBLE AS median_days_since_last_review, n.booked_rate
FROM master m LEFT JOIN nights n USING (neighbourhood_cleansed)
GROUP BY m.neighbourhood_cleansed, n.booked_rate
