-- The newest daily bar row per symbol (latest landing on a tie).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, fetched_at DESC) AS rn
    FROM bar_feed WHERE "interval" = '1d'
) WHERE rn = 1
