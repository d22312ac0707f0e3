-- Ids scraped more than once with differing rows: earliest and latest price and availability.
WITH rows_ AS (SELECT DISTINCT * FROM listings),
ordered AS (
    SELECT id, last_scraped, price, availability_365,
           row_number() OVER (PARTITION BY id ORDER BY last_scraped, price, availability_365) AS up,
           row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC, price DESC, availability_365 DESC) AS down,
           count(*) OVER (PARTITION BY id) AS n_versions
    FROM rows_
)
SELECT f.id, f.n_versions, f.last_scraped AS first_scraped, l.last_scraped AS last_scraped,
       f.price AS first_price, l.price AS last_price,
       TRY_CAST(NULLIF(regexp_replace(l.price, '[^0-9.]', '', 'g'), '') AS DOUBLE)
         - TRY_CAST(NULLIF(regexp_replace(f.price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price_change,
       f.availability_365 AS first_availability_365, l.availability_365 AS last_availability_365
FROM ordered f JOIN ordered l ON f.id = l.id AND f.up = 1 AND l.down = 1
WHERE f.n_versions > 1
