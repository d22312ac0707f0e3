-- Rows, declared columns and null tokens of each raw table.
SELECT 'listings' AS table_name, (SELECT count(*) FROM listings) AS n_rows, 63 AS n_columns,
       (SELECT count(*) FROM (UNPIVOT (SELECT
                    listing_url, last_scraped, source, name, description,
                    neighborhood_overview, picture_url, host_url, host_name, host_since,
                    host_location, host_about, host_response_time, host_response_rate, host_acceptance_rate,
                    host_is_superhost, host_neighbourhood, host_verifications, host_has_profile_pic, host_identity_verified,
                    neighbourhood, neighbourhood_cleansed, neighbourhood_group_cleansed, property_type, room_type,
                    bathrooms_text, amenities, price, has_availability, calendar_last_scraped,
                    first_review, last_review, license, instant_bookable
                FROM listings) ON COLUMNS(*) INTO NAME k VALUE v)
        WHERE v IN ('', 'N/A', 'NA', 'None', 'null', 'nan')) AS n_null_tokens
UNION ALL
SELECT 'calendar', (SELECT count(*) FROM calendar), 7,
       (SELECT count(*) FROM (UNPIVOT (SELECT date, available, price, adjusted_price FROM calendar)
                ON COLUMNS(*) INTO NAME k VALUE v)
        WHERE v IN ('', 'N/A', 'NA', 'None', 'null', 'nan'))
UNION ALL
SELECT 'reviews', (SELECT count(*) FROM reviews), 6,
       (SELECT count(*) FROM (UNPIVOT (SELECT date, reviewer_name, comments FROM reviews)
                ON COLUMNS(*) INTO NAME k VALUE v)
        WHERE v IN ('', 'N/A', 'NA', 'None', 'null', 'nan'))
UNION ALL
SELECT 'neighbourhoods', (SELECT count(*) FROM neighbourhoods), 2,
       (SELECT count(*) FROM (UNPIVOT (SELECT neighbourhood_group, neighbourhood FROM neighbourhoods)
                ON COLUMNS(*) INTO NAME k VALUE v)
        WHERE v IN ('', 'N/A', 'NA', 'None', 'null', 'nan'))
