-- Room types by median price.
WITH {master}
SELECT row_number() OVER (ORDER BY median(price_clean) DESC NULLS LAST, room_type)::INTEGER AS rank_no,
       room_type, median(price_clean) AS median_price, count(*) AS n_listings
FROM master GROUP BY room_type ORDER BY rank_no
