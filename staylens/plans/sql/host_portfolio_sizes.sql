-- Hosts per portfolio size from 1 to the largest.
WITH {master}, sizes AS (SELECT host_id, count(*) AS s FROM master GROUP BY host_id),
dist AS (SELECT s, count(*) AS n_hosts FROM sizes GROUP BY s),
spine AS (SELECT unnest(range(1, (SELECT max(s) FROM sizes) + 1)) AS portfolio_size)
SELECT portfolio_size::BIGINT AS portfolio_size, coalesce(n_hosts, 0)::BIGINT AS n_hosts,
       (coalesce(n_hosts, 0) * portfolio_size)::BIGINT AS n_listings
FROM spine LEFT JOIN dist ON dist.s = spine.portfolio_size ORDER BY 1
