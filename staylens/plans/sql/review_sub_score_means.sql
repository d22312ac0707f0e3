-- Mean of each review sub-score, lowest first.
WITH {master}, u AS (
    SELECT 'review_scores_accuracy' AS sub_score, avg(review_scores_accuracy) AS mean_score, count(review_scores_accuracy) AS n_scored FROM master
    UNION ALL SELECT 'review_scores_cleanliness', avg(review_scores_cleanliness), count(review_scores_cleanliness) FROM master
    UNION ALL SELECT 'review_scores_checkin', avg(review_scores_checkin), count(review_scores_checkin) FROM master
    UNION ALL SELECT 'review_scores_communication', avg(review_scores_communication), count(review_scores_communication) FROM master
    UNION ALL SELECT 'review_scores_location', avg(review_scores_location), count(review_scores_location) FROM master
    UNION ALL SELECT 'review_scores_value', avg(review_scores_value), count(review_scores_value) FROM master
)
SELECT row_number() OVER (ORDER BY mean_score NULLS LAST, sub_score)::INTEGER AS rank_no, sub_score, mean_score, n_scored
FROM u ORDER BY rank_no
