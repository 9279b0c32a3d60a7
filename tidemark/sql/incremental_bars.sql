-- Landed 30-minute bars strictly after each symbol's mark and no later than now + 1 minute.
WITH marks AS (
    SELECT symbol, max(bar_time) AS mark FROM bar_feed
    WHERE "interval" = '30m' AND fetched_at < TIMESTAMPTZ '${LOAD_CUT}+00'
    GROUP BY symbol
)
SELECT f.symbol, f.bar_time, f.fetched_at, f.close
FROM bar_feed f LEFT JOIN marks m ON m.symbol = f.symbol
WHERE f."interval" = '30m'
  AND f.fetched_at >= TIMESTAMPTZ '${LOAD_CUT}+00'
  AND coalesce(m.mark, TIMESTAMPTZ '${LOAD_AS_OF}+00' - INTERVAL 59 DAY) <= TIMESTAMPTZ '${LOAD_AS_OF}+00'
  AND f.bar_time > coalesce(m.mark, TIMESTAMPTZ '${LOAD_AS_OF}+00' - INTERVAL 59 DAY)
  AND f.bar_time <= TIMESTAMPTZ '${LOAD_AS_OF}+00' + INTERVAL 1 MINUTE
