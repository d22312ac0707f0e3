-- Equal-width histograms of the master table: NumPy's bin rule, last bin closed.
WITH {master}, vars AS (
    SELECT 'price_raw' AS variable, 60 AS bins, price_clean AS v FROM master
    UNION ALL SELECT 'price_capped', 60, CASE WHEN price_clean > 1000 THEN 1000.0 ELSE price_clean END FROM master
    UNION ALL SELECT 'rating', 40, review_scores_rating FROM master
    UNION ALL SELECT 'availability', 40, availability_365::DOUBLE FROM master
), ext AS (
    SELECT variable, bins,
           CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vars WHERE v IS NOT NULL GROUP BY 1, 2
), first_guess AS (
    SELECT variable, bins, lo, hi, v,
           least(greatest(floor((v - lo) * (bins / (hi - lo)))::INTEGER, 0), bins - 1) AS i0
    FROM vars JOIN ext USING (variable, bins) WHERE v IS NOT NULL
), binned AS (
    SELECT variable, CASE WHEN v < i0 * ((hi - lo) / bins) + lo THEN i0 - 1
                          WHEN v >= (i0 + 1) * ((hi - lo) / bins) + lo AND i0 < bins - 1 THEN i0 + 1
                          ELSE i0 END AS bin
    FROM first_guess
), counts AS (SELECT variable, bin, count(*) AS n FROM binned GROUP BY 1, 2),
spine AS (SELECT variable, bins, lo, hi, unnest(range(0, bins)) AS bin FROM ext)
SELECT s.variable, s.bin::INTEGER AS bin, s.bin * ((s.hi - s.lo) / s.bins) + s.lo AS bin_low,
       CASE WHEN s.bin = s.bins - 1 THEN s.hi ELSE (s.bin + 1) * ((s.hi - s.lo) / s.bins) + s.lo END AS bin_high,
       coalesce(c.n, 0) AS n
FROM spine s LEFT JOIN counts c USING (variable, bin)
