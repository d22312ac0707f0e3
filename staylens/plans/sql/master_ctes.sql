-- Clean, enriched and master listing rows as common table expressions,
-- snapshot 2025-09-21 (DuckDB dialect).  The near-duplicate flag is left
-- out: its name similarity has no SQL form.
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST,
                                 coalesce(price_clean > 0, false) DESC, price_clean NULLS FIRST,
                                 availability_365 NULLS FIRST) AS rn_
    FROM (SELECT *, TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price_clean
          FROM listings)
),
priced AS (SELECT * EXCLUDE (rn_) FROM ranked WHERE rn_ = 1),
kept AS (
    SELECT * REPLACE (
        round_even(latitude * 100000, 0) / 100000 AS latitude,
        round_even(longitude * 100000, 0) / 100000 AS longitude,
        coalesce(regexp_replace(room_type, '^[\s\x{a0}\x{2000}-\x{200a}\x{202f}\x{3000}]+|[\s\x{a0}\x{2000}-\x{200a}\x{202f}\x{3000}]+$', '', 'g'), 'Unknown') AS room_type,
        coalesce(regexp_replace(neighbourhood_cleansed, '^[\s\x{a0}\x{2000}-\x{200a}\x{202f}\x{3000}]+|[\s\x{a0}\x{2000}-\x{200a}\x{202f}\x{3000}]+$', '', 'g'), 'Unknown') AS neighbourhood_cleansed,
        CASE WHEN regexp_matches(trim(host_since), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
             THEN TRY_CAST(TRY_STRPTIME(substr(trim(host_since), 1, 10), '%Y-%m-%d') AS DATE) END AS host_since),
        CASE WHEN lower(property_type) LIKE '%entire%' THEN 'Entire place'
             WHEN lower(property_type) LIKE '%private room%' THEN 'Private room'
             WHEN lower(property_type) LIKE '%shared room%' THEN 'Shared room'
             WHEN lower(property_type) LIKE '%hotel%' THEN 'Hotel room'
             ELSE 'Other' END AS property_type_group
    FROM priced WHERE price_clean > 0
),
fences AS (
    SELECT quantile_cont(price_clean, 0.25) AS p1, quantile_cont(price_clean, 0.75) AS p3,
           quantile_cont(minimum_nights, 0.25) AS m1, quantile_cont(minimum_nights, 0.75) AS m3,
           quantile_cont(number_of_reviews, 0.25) AS r1, quantile_cont(number_of_reviews, 0.75) AS r3
    FROM kept
),
clean AS (
    SELECT k.*,
           NOT coalesce(k.latitude BETWEEN 55.80 AND 56.05 AND k.longitude BETWEEN -3.35 AND -2.95, false)
               AS coord_outside_expected_bbox,
           coalesce(k.price_clean < f.p1 - 1.5 * (f.p3 - f.p1) OR k.price_clean > f.p3 + 1.5 * (f.p3 - f.p1), false)
               AS price_is_outlier,
           coalesce(k.minimum_nights < f.m1 - 1.5 * (f.m3 - f.m1) OR k.minimum_nights > f.m3 + 1.5 * (f.m3 - f.m1), false)
               AS minimum_nights_is_outlier,
           coalesce(k.number_of_reviews < f.r1 - 1.5 * (f.r3 - f.r1) OR k.number_of_reviews > f.r3 + 1.5 * (f.r3 - f.r1), false)
               AS number_of_reviews_is_outlier
    FROM kept k, fences f
),
cal_metrics AS (
    SELECT listing_id, count(*) AS total_nights, count(*) FILTER (WHERE available = 'f') AS booked_nights
    FROM (SELECT DISTINCT * FROM calendar) GROUP BY listing_id
),
rev_metrics AS (
    SELECT listing_id, count(*) AS review_count_computed,
           min(TRY_CAST(TRY_STRPTIME(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE)) AS first_review_date_computed,
           max(TRY_CAST(TRY_STRPTIME(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE)) AS last_review_date_computed
    FROM (SELECT DISTINCT * FROM reviews) GROUP BY listing_id
),
enriched AS (
    SELECT c.*, cm.total_nights, cm.booked_nights,
           cm.booked_nights / cm.total_nights AS occupancy_rate,
           c.price_clean * cm.booked_nights AS estimated_annual_revenue,
           coalesce(rm.review_count_computed, 0) AS review_count_computed,
           rm.first_review_date_computed, rm.last_review_date_computed,
           date_diff('day', rm.last_review_date_computed, DATE '2025-09-21') AS days_since_last_review
    FROM clean c
    LEFT JOIN cal_metrics cm ON cm.listing_id = c.id
    LEFT JOIN rev_metrics rm ON rm.listing_id = c.id
),
derived AS (
    SELECT e.* REPLACE (
               CASE WHEN e.review_count_computed > 0
                         AND date_diff('day', e.first_review_date_computed, DATE '2025-09-21') > 0
                    THEN e.review_count_computed / (date_diff('day', e.first_review_date_computed, DATE '2025-09-21') / 30.44)
               END AS reviews_per_month),
           date_diff('day', e.host_since, DATE '2025-09-21') / 365.25 AS host_tenure_years,
           CASE WHEN e.bedrooms <> 0 THEN e.price_clean / e.bedrooms END AS price_per_bedroom,
           CASE WHEN (SELECT count(bathrooms) FROM enriched) > 0 THEN e.bathrooms
                ELSE TRY_CAST(regexp_extract(e.bathrooms_text, '(\d+(?:\.\d+)?)', 1) AS DOUBLE) END AS bathrooms_numeric,
           2 * 6371 * asin(sqrt(pow(sin(radians(55.9486 - e.latitude) / 2), 2)
               + cos(radians(e.latitude)) * cos(radians(55.9486)) * pow(sin(radians(-3.1999 - e.longitude) / 2), 2)))
               AS distance_from_centre_km
    FROM enriched e
),
nbhd AS (
    SELECT neighbourhood_cleansed, median(price_clean) AS neighbourhood_median_price,
           avg(review_scores_rating) AS neighbourhood_avg_rating, count(*) AS neighbourhood_listing_count
    FROM derived GROUP BY neighbourhood_cleansed
),
master AS (
    SELECT d.*, n.neighbourhood_median_price, n.neighbourhood_avg_rating, n.neighbourhood_listing_count
    FROM derived d JOIN nbhd n USING (neighbourhood_cleansed)
)
