-- Listings without a positive parsed price, one row per id.
WITH {master}
SELECT id, name, price, 'price missing or <= 0' AS reason
FROM priced WHERE price_clean IS NULL OR price_clean <= 0
