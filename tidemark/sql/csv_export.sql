-- Normalized bars as the text a CSV export holds.
WITH lookup AS (
    SELECT symbol, arg_max(exchange, seq) AS exchange
    FROM tickers WHERE list_name = 'exchange_map' AND exchange IS NOT NULL
    GROUP BY symbol
), symbols AS (
    SELECT s.symbol, coalesce(l.exchange, CASE WHEN strpos(s.symbol, '.') > 0
                                               THEN string_split(s.symbol, '.')[-1] END) AS exchange
    FROM (SELECT DISTINCT symbol FROM bar_feed) s LEFT JOIN lookup l ON l.symbol = s.symbol
), zoned AS (
    SELECT s.symbol, s.exchange, z.timezone FROM symbols s JOIN exchange_zones z ON z.exchange = s.exchange
)
SELECT f.symbol AS Symbol, strftime(timezone(z.timezone, f.bar_time), '%Y-%m-%d %H:%M:%S') AS Datetime,
       CAST(f.close AS VARCHAR) AS Close, strftime(timezone('UTC', f.bar_time), '%Y-%m-%d %H:%M:%S') AS UTCDatetime
FROM bar_feed f JOIN zoned z ON z.symbol = f.symbol
WHERE f."interval" = '30m'
