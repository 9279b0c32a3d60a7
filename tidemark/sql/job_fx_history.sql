-- Daily FX bars after the stored history's newest date and before the run's FX business date.
WITH daily AS (
    SELECT CAST(timezone('UTC', bar_time + INTERVAL 12 HOUR) AS DATE) AS Date, 'USD' AS base_cur,
           split_part(ticker, '=', 1) AS target_cur, open AS Open, high AS High, low AS Low,
           close AS Close, adj_close AS AdjClose, volume AS Volume
    FROM fx_bars WHERE "interval" = '1d'
), stored AS (
    SELECT * FROM daily WHERE Date >= DATE '${FX_FIRST_DATE}' AND Date < DATE '${FX_STORED_BEFORE}'
), run AS (
    SELECT CAST(timezone('America/New_York', TIMESTAMPTZ '${FX_AS_OF}+00') AS DATE)
             - CASE WHEN hour(timezone('America/New_York', TIMESTAMPTZ '${FX_AS_OF}+00')) < 17 THEN 1 ELSE 0 END AS end_date,
           strftime(timezone('America/New_York', TIMESTAMPTZ '${FX_AS_OF}+00'), '%Y/%m/%d-%H:%M:%S') AS server_time
)
SELECT d.*, r.server_time FROM daily d, run r
WHERE d.Date >= coalesce((SELECT max(Date) FROM stored) + 1, DATE '${FX_FIRST_DATE}') AND d.Date < r.end_date
