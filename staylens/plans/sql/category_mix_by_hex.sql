-- Counts and shares of room types and property groups per hexagon.
WITH {master}, {hex}, long AS (
    SELECT 'room_type' AS dimension, lattice, col, row_no, room_type AS category FROM hex
    UNION ALL SELECT 'property_type_group', lattice, col, row_no, property_type_group FROM hex
), totals AS (SELECT lattice, col, row_no, count(*) AS cell_n FROM hex GROUP BY 1, 2, 3)
SELECT dimension, lattice, col, row_no, category, count(*) AS n_listings, count(*) / any_value(cell_n) AS share
FROM long JOIN totals USING (lattice, col, row_no) GROUP BY 1, 2, 3, 4, 5
