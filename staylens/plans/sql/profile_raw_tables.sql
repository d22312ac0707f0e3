-- Type, null share and exact distinct count of every column of the four raw
-- tables, after the scrape's null tokens become nulls.
WITH cols AS (
    SELECT table_name, column_name, column_index::INTEGER AS column_position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
    FROM duckdb_columns() WHERE table_name IN ('listings', 'calendar', 'reviews', 'neighbourhoods')
),
sizes AS (
    SELECT 'listings' AS table_name, count(*) AS n_rows FROM listings
    UNION ALL SELECT 'calendar', count(*) FROM calendar
    UNION ALL SELECT 'reviews', count(*) FROM reviews
    UNION ALL SELECT 'neighbourhoods', count(*) FROM neighbourhoods
),
cells AS (
    SELECT 'listings' AS table_name, column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM listings) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'calendar', column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM calendar) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'reviews', column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM reviews) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'neighbourhoods', column_name, v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM neighbourhoods) ON COLUMNS(*) INTO NAME column_name VALUE v)
),
stats AS (
    SELECT table_name, column_name, count(v) AS n_non_null, count(DISTINCT v) AS n_distinct
    FROM cells WHERE v NOT IN ('', 'N/A', 'NA', 'None', 'null', 'nan') GROUP BY 1, 2
)
SELECT c.table_name, c.column_name, c.column_position, c.data_type, s.n_rows,
       (count(*) OVER (PARTITION BY c.table_name))::INTEGER AS n_columns,
       round(100.0 * (s.n_rows - coalesce(st.n_non_null, 0)) / s.n_rows, 1) AS null_pct,
       coalesce(st.n_distinct, 0) AS n_distinct
FROM cols c JOIN sizes s USING (table_name) LEFT JOIN stats st USING (table_name, column_name)
