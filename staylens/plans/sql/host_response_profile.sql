-- Hosts per segment and response value, with the share of hosts at or below each known rate.
WITH {master},
hosts AS (
    SELECT host_id,
           CASE WHEN count(*) = 1 THEN 'Single listing' WHEN count(*) <= 5 THEN 'Small operator (2-5)'
                ELSE 'Professional operator (6+)' END AS host_segment,
           arg_min_null(host_response_time, id) AS response_time,
           arg_min_null(host_response_rate, id) AS response_rate,
           arg_min_null(host_acceptance_rate, id) AS acceptance_rate
    FROM master WHERE host_id IS NOT NULL GROUP BY host_id
),
texts AS (
    SELECT host_segment, 'response_time' AS measure, trim(response_time) AS text FROM hosts
    UNION ALL SELECT host_segment, 'response_rate', trim(response_rate) FROM hosts
    UNION ALL SELECT host_segment, 'acceptance_rate', trim(acceptance_rate) FROM hosts
),
rated AS (
    SELECT *, CASE WHEN measure <> 'response_time'
                   THEN TRY_CAST(nullif(regexp_extract(text, '^([0-9]+(\.[0-9]+)?)\s*%$', 1), '') AS DOUBLE) END AS rate
    FROM texts
),
counted AS (
    SELECT host_segment, measure, rate, count(*) AS n_hosts,
           CASE WHEN text IS NULL OR text IN ('', 'N/A', 'NA', 'None', 'null', 'nan')
                     OR (measure <> 'response_time' AND rate IS NULL) THEN 'Unknown' ELSE text END AS value
    FROM rated GROUP BY ALL
)
SELECT c.host_segment, c.measure, c.value, c.rate, c.n_hosts,
       100.0 * c.n_hosts / (SELECT sum(n_hosts) FROM counted o
                            WHERE o.host_segment = c.host_segment AND o.measure = c.measure) AS pct_of_hosts,
       CASE WHEN c.rate IS NOT NULL THEN
           (SELECT 100.0 * sum(n_hosts) FILTER (WHERE o.rate <= c.rate) / sum(n_hosts) FROM counted o
            WHERE o.host_segment = c.host_segment AND o.measure = c.measure AND o.rate IS NOT NULL)
       END AS pct_at_or_below
FROM counted c
