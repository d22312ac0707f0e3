-- Calendar occupancy and review metrics per clean listing.
WITH {master}
SELECT id, total_nights, booked_nights, occupancy_rate, estimated_annual_revenue, review_count_computed,
       first_review_date_computed, last_review_date_computed, days_since_last_review
FROM master
