-- Completeness of the calendar's minimum-nights column.
SELECT count(*) AS n_rows, count(minimum_nights) AS n_non_null,
       CASE WHEN count(*) > 0 THEN 100.0 * count(minimum_nights) / count(*) END AS pct_non_null
FROM calendar
