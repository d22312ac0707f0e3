-- Superhosts against other hosts, 2 dp half to even.
WITH {master}
SELECT host_is_superhost, round_even(median(price_clean), 2) AS median_price,
       round_even(avg(review_scores_rating), 2) AS avg_review_score, round_even(avg(occupancy_rate), 2) AS avg_occupancy,
       count(*) AS n_listings
FROM master WHERE host_is_superhost IS NOT NULL GROUP BY 1 ORDER BY 1
