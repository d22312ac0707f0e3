-- Mean, least and greatest rating per hexagon holding a rated listing.
WITH {master}, {hex}
SELECT lattice, col, row_no, count(*) AS n_rated, avg(review_scores_rating) AS avg_rating,
       min(review_scores_rating) AS min_rating, max(review_scores_rating) AS max_rating
FROM hex WHERE review_scores_rating IS NOT NULL GROUP BY 1, 2, 3
