-- Recomputed against declared review counts.
WITH {master}
SELECT count(*) AS n_listings, count(*) FILTER (WHERE abs(review_count_computed - number_of_reviews) > 0) AS n_mismatch,
       median(abs(review_count_computed - number_of_reviews))::DOUBLE AS median_abs_gap,
       max(abs(review_count_computed - number_of_reviews))::BIGINT AS max_abs_gap
FROM master WHERE number_of_reviews IS NOT NULL
