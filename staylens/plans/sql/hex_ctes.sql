-- Master rows with coordinates assigned to hexagons of a 45-column grid
-- over the padded extent of all such rows.
hex_pts AS (
    SELECT longitude AS x, latitude AS y, review_scores_rating, room_type, property_type_group
    FROM master WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
hex_raw AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM hex_pts),
hex_wid AS (
    SELECT CASE WHEN x0 = x1 THEN (CASE WHEN x0 = 0 THEN -0.1 ELSE x0 - 0.1 * abs(x0) END) ELSE x0 END AS xa,
           CASE WHEN x0 = x1 THEN (CASE WHEN x1 = 0 THEN 0.1 ELSE x1 + 0.1 * abs(x1) END) ELSE x1 END AS xb,
           CASE WHEN y0 = y1 THEN (CASE WHEN y0 = 0 THEN -0.1 ELSE y0 - 0.1 * abs(y0) END) ELSE y0 END AS ya,
           CASE WHEN y0 = y1 THEN (CASE WHEN y1 = 0 THEN 0.1 ELSE y1 + 0.1 * abs(y1) END) ELSE y1 END AS yb
    FROM hex_raw
),
hex_ext AS (
    SELECT xa - 1e-9 * (xb - xa) AS xmin, ya - 1e-9 * (yb - ya) AS ymin,
           ((xb + 1e-9 * (xb - xa)) - (xa - 1e-9 * (xb - xa))) / 45 AS sx,
           ((yb + 1e-9 * (yb - ya)) - (ya - 1e-9 * (yb - ya))) / 25 AS sy
    FROM hex_wid
),
hex_uv AS (SELECT p.*, (x - xmin) / sx AS u, (y - ymin) / sy AS v FROM hex_pts p, hex_ext),
hex_cells AS (
    SELECT *,
           CASE WHEN pow(u - round_even(u, 0), 2) + 3 * pow(v - round_even(v, 0), 2)
                     < pow(u - floor(u) - 0.5, 2) + 3 * pow(v - floor(v) - 0.5, 2) THEN 1 ELSE 2 END AS lattice
    FROM hex_uv
),
hex AS (
    SELECT lattice::INTEGER AS lattice,
           (CASE WHEN lattice = 1 THEN round_even(u, 0) ELSE floor(u) END)::INTEGER AS col,
           (CASE WHEN lattice = 1 THEN round_even(v, 0) ELSE floor(v) END)::INTEGER AS row_no,
           review_scores_rating, room_type, property_type_group
    FROM hex_cells
)
