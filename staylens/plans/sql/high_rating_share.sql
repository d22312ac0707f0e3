-- Share of listings rated at least 4.8.
WITH {master}
SELECT count(*) AS n_listings, count(review_scores_rating) AS n_rated,
       count(*) FILTER (WHERE review_scores_rating >= 4.8) AS n_high,
       100.0 * count(*) FILTER (WHERE review_scores_rating >= 4.8) / count(*) AS pct_of_all,
       CASE WHEN count(review_scores_rating) > 0
            THEN 100.0 * count(*) FILTER (WHERE review_scores_rating >= 4.8) / count(review_scores_rating) END AS pct_of_rated
FROM master
