-- Daily FX bars dated in [start, end) with USD as base and the ticker's currency as target.
SELECT CAST(timezone('UTC', bar_time + INTERVAL 12 HOUR) AS DATE) AS Date, 'USD' AS base_cur,
       split_part(ticker, '=', 1) AS target_cur, open AS Open, high AS High, low AS Low,
       close AS Close, adj_close AS AdjClose, volume AS Volume
FROM fx_bars
WHERE "interval" = '1d'
  AND CAST(timezone('UTC', bar_time + INTERVAL 12 HOUR) AS DATE) >= DATE '${FX_START}'
  AND CAST(timezone('UTC', bar_time + INTERVAL 12 HOUR) AS DATE) < DATE '${FX_END}'
