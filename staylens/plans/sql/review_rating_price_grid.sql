-- Listings and mean price capped at 500 over a 30 × 30 review-count × rating grid.
WITH {master}, m AS (
    SELECT number_of_reviews::DOUBLE AS rx, review_scores_rating AS ry,
           CASE WHEN price_clean > 500 THEN 500.0 ELSE price_clean END AS capped
    FROM master WHERE number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL
), e AS (
    SELECT CASE WHEN min(rx) = max(rx) THEN min(rx) - 0.5 ELSE min(rx) END AS alo,
           CASE WHEN min(rx) = max(rx) THEN max(rx) + 0.5 ELSE max(rx) END AS ahi,
           CASE WHEN min(ry) = max(ry) THEN min(ry) - 0.5 ELSE min(ry) END AS blo,
           CASE WHEN min(ry) = max(ry) THEN max(ry) + 0.5 ELSE max(ry) END AS bhi
    FROM m
), g AS (
    SELECT m.*, e.*, least(greatest(floor((rx - alo) * (30 / (ahi - alo)))::INTEGER, 0), 29) AS i0,
           least(greatest(floor((ry - blo) * (30 / (bhi - blo)))::INTEGER, 0), 29) AS j0
    FROM m, e
), b AS (
    SELECT CASE WHEN rx < i0 * ((ahi - alo) / 30) + alo THEN i0 - 1
                WHEN rx >= (i0 + 1) * ((ahi - alo) / 30) + alo AND i0 < 29 THEN i0 + 1 ELSE i0 END AS reviews_bin,
           CASE WHEN ry < j0 * ((bhi - blo) / 30) + blo THEN j0 - 1
                WHEN ry >= (j0 + 1) * ((bhi - blo) / 30) + blo AND j0 < 29 THEN j0 + 1 ELSE j0 END AS rating_bin,
           capped
    FROM g
)
SELECT reviews_bin::INTEGER AS reviews_bin, rating_bin::INTEGER AS rating_bin, count(*) AS n_listings,
       avg(capped) AS avg_price_capped
FROM b GROUP BY 1, 2
