-- Count, mean, sample std, min, exact quartiles and max of ten master columns, 2 dp half to even.
WITH {master}, long AS (
    SELECT * FROM (
        SELECT 1 AS pos, 'price_clean' AS column_name, price_clean::DOUBLE AS v FROM master
        UNION ALL SELECT 2, 'accommodates', accommodates::DOUBLE FROM master
        UNION ALL SELECT 3, 'bedrooms', bedrooms::DOUBLE FROM master
        UNION ALL SELECT 4, 'bathrooms', bathrooms::DOUBLE FROM master
        UNION ALL SELECT 5, 'minimum_nights', minimum_nights::DOUBLE FROM master
        UNION ALL SELECT 6, 'number_of_reviews', number_of_reviews::DOUBLE FROM master
        UNION ALL SELECT 7, 'review_scores_rating', review_scores_rating::DOUBLE FROM master
        UNION ALL SELECT 8, 'host_tenure_years', host_tenure_years::DOUBLE FROM master
        UNION ALL SELECT 9, 'occupancy_rate', occupancy_rate::DOUBLE FROM master
        UNION ALL SELECT 10, 'reviews_per_month', reviews_per_month::DOUBLE FROM master)
)
SELECT column_name, count(v) AS n, round_even(avg(v), 2) AS mean,
       round_even(CASE WHEN count(v) >= 2 THEN stddev_samp(v) END, 2) AS std, round_even(min(v), 2) AS min,
       round_even(quantile_cont(v, 0.25), 2) AS q25, round_even(quantile_cont(v, 0.5), 2) AS q50,
       round_even(quantile_cont(v, 0.75), 2) AS q75, round_even(max(v), 2) AS max
FROM long GROUP BY pos, column_name ORDER BY pos
