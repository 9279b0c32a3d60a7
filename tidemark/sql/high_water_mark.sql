-- Newest stored 30-minute bar time per symbol, plus the overall newest under a null symbol.
WITH stored AS (
    SELECT symbol, bar_time FROM bar_feed
    WHERE "interval" = '30m' AND fetched_at < TIMESTAMPTZ '${LOAD_CUT}+00'
)
SELECT symbol, max(bar_time) AS max_time FROM stored GROUP BY symbol
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS symbol, max(bar_time) AS max_time FROM stored
