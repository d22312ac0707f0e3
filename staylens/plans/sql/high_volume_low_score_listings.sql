-- The ten most reviewed listings among those reviewed more than the 75th percentile and rated below 4.5.
WITH {master}, p AS (SELECT quantile_cont(number_of_reviews, 0.75) AS p75 FROM master),
hit AS (SELECT m.*, p.p75 FROM master m, p WHERE m.number_of_reviews > p.p75 AND m.review_scores_rating < 4.5)
SELECT row_number() OVER (ORDER BY number_of_reviews DESC, id)::INTEGER AS rank_no, id, name, room_type,
       price_clean, number_of_reviews, review_scores_rating, (SELECT count(*) FROM hit) AS n_matching, p75
FROM hit ORDER BY rank_no LIMIT 10
