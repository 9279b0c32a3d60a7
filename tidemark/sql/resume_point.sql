-- Day after each 'global' symbol's newest stored daily bar, else 2010-01-01.
WITH marks AS (
    SELECT symbol, max(bar_time) AS mark FROM bar_feed
    WHERE "interval" = '1d' AND fetched_at < TIMESTAMPTZ '${LOAD_CUT}+00'
    GROUP BY symbol
)
SELECT u.symbol,
       coalesce(CAST(CAST(timezone('UTC', m.mark + INTERVAL 12 HOUR) AS DATE) + INTERVAL 1 DAY AS DATE),
                DATE '2010-01-01') AS resume
FROM (SELECT DISTINCT symbol FROM tickers WHERE list_name = '${GLOBAL_LIST}') u
LEFT JOIN marks m ON m.symbol = u.symbol
