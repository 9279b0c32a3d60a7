-- Spot FX table of one day: last rates, the USD identity row and the New York run stamp.
WITH day_rows AS (
    SELECT * FROM fx_bars
    WHERE "interval" = '5m' AND CAST(timezone('UTC', bar_time) AS DATE) = DATE '${FX_DAY}'
), rates AS (
    SELECT 'USD' AS base_cur, split_part(ticker, '=', 1) AS target_cur,
           (SELECT max(bar_time) FROM day_rows) AS last_updated,
           arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS rate
    FROM day_rows GROUP BY ticker
    UNION ALL
    SELECT 'USD', 'USD', (SELECT max(bar_time) FROM day_rows), 1.0
)
SELECT *, strftime(timezone('America/New_York', TIMESTAMPTZ '${FX_AS_OF}+00'), '%Y/%m/%d-%H:%M:%S') AS server_time
FROM rates
