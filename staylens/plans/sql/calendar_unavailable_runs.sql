-- Runs of unavailable nights: a night starts a run when the night before it was not unavailable.
WITH nights AS (
    SELECT listing_id, night, bool_or(coalesce(available = 'f', false)) AS taken
    FROM (SELECT listing_id, available,
                 CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$')
                      THEN TRY_CAST(TRY_STRPTIME(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS night
          FROM calendar)
    WHERE night IS NOT NULL GROUP BY ALL
),
taken AS (
    SELECT n.listing_id, n.night, p.night IS NULL AS starts
    FROM nights n LEFT JOIN nights p
      ON n.listing_id IS NOT DISTINCT FROM p.listing_id AND p.night = n.night - 1 AND p.taken
    WHERE n.taken
),
runs AS (
    SELECT *, count_if(starts) OVER (PARTITION BY listing_id ORDER BY night) AS run FROM taken
),
ends AS (SELECT listing_id, min(night) AS low, max(night) AS high FROM nights GROUP BY listing_id)
SELECT r.listing_id, min(r.night) AS run_start, max(r.night) AS run_end, count(*)::INTEGER AS n_nights,
       min(r.night) = any_value(e.low) OR max(r.night) = any_value(e.high) AS is_cut_off
FROM runs r JOIN ends e ON r.listing_id IS NOT DISTINCT FROM e.listing_id
GROUP BY r.listing_id, r.run
