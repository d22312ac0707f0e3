-- Box-plot numbers of price by room type and by host segment.
WITH {master}, seg AS (
    SELECT m.*, CASE WHEN s.n = 1 THEN 'Single listing' WHEN s.n <= 5 THEN 'Small operator (2-5)'
                     ELSE 'Professional operator (6+)' END AS host_segment
    FROM master m JOIN (SELECT host_id, count(*) AS n FROM master GROUP BY host_id) s USING (host_id)
), long AS (
    SELECT 'room_type' AS grouping, room_type AS group_value, price_clean AS v FROM seg WHERE price_clean IS NOT NULL
    UNION ALL SELECT 'host_segment', host_segment, price_clean FROM seg WHERE price_clean IS NOT NULL
), q AS (
    SELECT grouping, group_value, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY 1, 2
)
SELECT q.grouping, q.group_value, q.n, q.q1, q.median, q.q3,
       min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN long l USING (grouping, group_value)
GROUP BY q.grouping, q.group_value, q.n, q.q1, q.median, q.q3
