-- New 30-minute bars of the regional universe past each symbol's stored mark.
WITH universe AS (
    SELECT DISTINCT symbol FROM tickers WHERE list_name = '${REGION}'
    EXCEPT
    SELECT symbol FROM tickers WHERE list_name = 'blacklist'
), lookup AS (
    SELECT symbol, arg_max(exchange, seq) AS exchange
    FROM tickers WHERE list_name = 'exchange_map' AND exchange IS NOT NULL
    GROUP BY symbol
), zoned AS (
    SELECT u.symbol, z.exchange, z.timezone
    FROM universe u
    LEFT JOIN lookup l ON l.symbol = u.symbol
    JOIN exchange_zones z ON z.exchange = coalesce(
        l.exchange, CASE WHEN strpos(u.symbol, '.') > 0 THEN string_split(u.symbol, '.')[-1] END)
), marks AS (
    SELECT symbol, max(bar_time) AS mark FROM bar_feed
    WHERE "interval" = '30m' AND fetched_at < TIMESTAMPTZ '${LOAD_CUT}+00'
    GROUP BY symbol
), candidates AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.symbol, f.bar_time
                                   ORDER BY f.fetched_at DESC, f.close, f.open, f.high, f.low, f.adj_close, f.volume) AS rn
    FROM bar_feed f LEFT JOIN marks m ON m.symbol = f.symbol
    WHERE f."interval" = '30m'
      AND f.fetched_at >= TIMESTAMPTZ '${LOAD_CUT}+00'
      AND f.fetched_at <= TIMESTAMPTZ '${LOAD_AS_OF}+00'
      AND f.bar_time > coalesce(m.mark, TIMESTAMPTZ '${LOAD_AS_OF}+00' - INTERVAL 59 DAY)
      AND f.bar_time <= TIMESTAMPTZ '${LOAD_AS_OF}+00' + INTERVAL 1 MINUTE
)
SELECT timezone(z.timezone, c.bar_time) AS Datetime, c.symbol AS Symbol, z.exchange AS Exchange,
       c.close AS Close, c.open AS Open, c.high AS High, c.low AS Low, c.volume AS Volume,
       c.adj_close AS AdjClose, c.bar_time AS UTCDatetime, z.timezone
FROM candidates c JOIN zoned z ON z.symbol = c.symbol
WHERE c.rn = 1
