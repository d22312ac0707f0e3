-- The price-model feature rows (DuckDB dialect).
top_nbhd AS (
    SELECT neighbourhood_cleansed FROM master GROUP BY 1 ORDER BY count(*) DESC, neighbourhood_cleansed LIMIT 15
),
rating_median AS (SELECT median(review_scores_rating) AS med FROM master),
features AS (
    SELECT id, accommodates::DOUBLE AS accommodates, bedrooms::DOUBLE AS bedrooms,
           bathrooms_numeric::DOUBLE AS bathrooms_numeric, minimum_nights::DOUBLE AS minimum_nights,
           coalesce(review_scores_rating, r.med)::DOUBLE AS review_scores_rating,
           host_tenure_years::DOUBLE AS host_tenure_years, distance_from_centre_km::DOUBLE AS distance_from_centre_km,
           ((room_type = 'Entire home/apt')::INTEGER * accommodates)::DOUBLE AS entire_home_x_accommodates,
           CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS host_is_superhost,
           (review_scores_rating IS NULL)::INTEGER AS has_no_reviews,
           coalesce(regexp_matches(lower(amenities), 'wifi'), false)::INTEGER AS has_wifi,
           coalesce(regexp_matches(lower(amenities), 'kitchen'), false)::INTEGER AS has_kitchen,
           coalesce(regexp_matches(lower(amenities), 'free parking'), false)::INTEGER AS has_parking,
           coalesce(regexp_matches(lower(amenities), 'washer'), false)::INTEGER AS has_washer,
           coalesce(regexp_matches(lower(amenities), 'air conditioning'), false)::INTEGER AS has_aircon,
           coalesce(regexp_matches(lower(amenities), 'dedicated workspace'), false)::INTEGER AS has_workspace,
           coalesce(regexp_matches(lower(amenities), 'elevator'), false)::INTEGER AS has_elevator,
           coalesce(regexp_matches(lower(amenities), 'pool|hot tub'), false)::INTEGER AS has_pool_or_hottub,
           room_type, property_type_group,
           CASE WHEN neighbourhood_cleansed IN (SELECT neighbourhood_cleansed FROM top_nbhd)
                THEN neighbourhood_cleansed ELSE 'Other' END AS neighbourhood_top,
           ln(1 + price_clean) AS label
    FROM master, rating_median r
    WHERE host_tenure_years IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms_numeric IS NOT NULL
      AND price_clean IS NOT NULL
)
