-- Last non-null 5-minute close of the day per ticker, stamped with the day's last bar time.
WITH day_rows AS (
    SELECT * FROM fx_bars
    WHERE "interval" = '5m' AND CAST(timezone('UTC', bar_time) AS DATE) = DATE '${FX_DAY}'
)
SELECT ticker,
       arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS rate,
       (SELECT max(bar_time) FROM day_rows) AS last_updated
FROM day_rows GROUP BY ticker
