-- Share of single-listing hosts and of listings held by the largest tenth of hosts.
WITH {master}, sizes AS (SELECT host_id, count(*) AS s FROM master GROUP BY host_id),
by_size AS (SELECT s, row_number() OVER (ORDER BY s DESC, host_id) AS r FROM sizes),
tot AS (SELECT count(*) AS n_hosts, sum(s) AS n_rows, count(*) FILTER (WHERE s = 1) AS n_single FROM sizes)
SELECT n_hosts, 100.0 * n_single / n_hosts AS pct_single_listing_hosts, floor(0.1 * n_hosts)::BIGINT AS top_k,
       100.0 * coalesce((SELECT sum(s) FROM by_size WHERE r <= floor(0.1 * n_hosts)), 0) / n_rows AS pct_listings_top_decile
FROM tot
