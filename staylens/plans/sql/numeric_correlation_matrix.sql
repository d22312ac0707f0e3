-- Pearson matrix of ten master columns with pairwise deletion.
WITH {master}, long AS (
    SELECT id, name, v FROM (
        SELECT id, price_clean::DOUBLE AS price_clean, accommodates::DOUBLE AS accommodates,
               bedrooms::DOUBLE AS bedrooms, bathrooms_numeric::DOUBLE AS bathrooms_numeric,
               minimum_nights::DOUBLE AS minimum_nights, number_of_reviews::DOUBLE AS number_of_reviews,
               review_scores_rating::DOUBLE AS review_scores_rating, host_tenure_years::DOUBLE AS host_tenure_years,
               occupancy_rate::DOUBLE AS occupancy_rate, distance_from_centre_km::DOUBLE AS distance_from_centre_km
        FROM master)
    UNPIVOT (v FOR name IN (price_clean, accommodates, bedrooms, bathrooms_numeric, minimum_nights,
                            number_of_reviews, review_scores_rating, host_tenure_years, occupancy_rate,
                            distance_from_centre_km))
), names AS (SELECT DISTINCT name FROM long), pairs AS (
    SELECT a.name AS x_column, b.name AS y_column, a.v AS x, b.v AS y
    FROM long a JOIN long b ON a.id = b.id
)
SELECT x_column, y_column, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM pairs GROUP BY 1, 2
