-- The six star tables as common table expressions over the master rows and
-- the raw calendar (keys and the columns the audits need).
dim_date AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
                      THEN TRY_CAST(TRY_STRPTIME(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS d
          FROM calendar)
),
dim_host AS (SELECT DISTINCT host_id FROM master),
dim_neighbourhood AS (SELECT DISTINCT neighbourhood_cleansed FROM master),
dim_listing AS (SELECT id AS listing_id, host_id, neighbourhood_cleansed FROM master),
fact_listing_snapshot AS (SELECT id AS listing_id FROM master),
fact_calendar_daily AS (
    SELECT DISTINCT listing_id, available = 't' AS available,
           TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price,
           CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
                THEN TRY_CAST(TRY_STRPTIME(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date
    FROM calendar WHERE listing_id IN (SELECT id FROM master)
)
