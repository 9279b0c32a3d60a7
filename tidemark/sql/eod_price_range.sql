-- One symbol's daily prices between two inclusive dates, by date.
WITH daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) AS rn
        FROM bar_feed WHERE "interval" = '1d'
    ) WHERE rn = 1
)
SELECT CAST(timezone('UTC', bar_time + INTERVAL 12 HOUR) AS DATE) AS Date, symbol AS Symbol,
       adj_close AS AdjClose, close AS Close, open AS Open, high AS High, low AS Low, volume AS Volume
FROM daily
WHERE symbol = '${HISTORY_SYMBOL}'
  AND CAST(timezone('UTC', bar_time + INTERVAL 12 HOUR) AS DATE) BETWEEN DATE '${HISTORY_START}' AND DATE '${HISTORY_END}'
ORDER BY Date
