-- The ten neighbourhoods with the highest median price.
WITH {master}
SELECT row_number() OVER (ORDER BY neighbourhood_median_price DESC NULLS LAST, neighbourhood_cleansed)::INTEGER AS rank_no,
       neighbourhood_cleansed, neighbourhood_median_price, neighbourhood_listing_count::BIGINT AS neighbourhood_listing_count
FROM nbhd ORDER BY rank_no LIMIT 10
