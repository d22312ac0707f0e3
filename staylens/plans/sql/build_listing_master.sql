-- Derived fields and neighbourhood measures of the master table.
WITH {master}
SELECT id, host_tenure_years, reviews_per_month, price_per_bedroom, neighbourhood_cleansed,
       neighbourhood_median_price, neighbourhood_avg_rating, neighbourhood_listing_count, bathrooms_numeric,
       distance_from_centre_km
FROM master
