-- Last rates as USD pairs plus the USD-to-USD row at 1.0.
WITH day_rows AS (
    SELECT * FROM fx_bars
    WHERE "interval" = '5m' AND CAST(timezone('UTC', bar_time) AS DATE) = DATE '${FX_DAY}'
)
SELECT 'USD' AS base_cur, split_part(ticker, '=', 1) AS target_cur,
       arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS rate,
       (SELECT max(bar_time) FROM day_rows) AS last_updated
FROM day_rows GROUP BY ticker
UNION ALL
SELECT 'USD', 'USD', 1.0, (SELECT max(bar_time) FROM day_rows)
