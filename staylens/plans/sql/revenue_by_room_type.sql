-- Revenue estimate by room type and property group.
WITH {master}
SELECT room_type, property_type_group, count(*) AS n_listings, count(booked_nights) AS n_with_calendar,
       sum(booked_nights)::BIGINT AS total_booked_nights, sum(price_clean * booked_nights) AS total_revenue,
       median(price_clean * booked_nights) AS median_revenue, sum(booked_nights)::BIGINT AS revenue_coded_form
FROM master GROUP BY 1, 2
