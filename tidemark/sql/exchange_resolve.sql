-- Exchange of each 'global' symbol: its last exchange_map line, else its ticker suffix.
WITH universe AS (
    SELECT DISTINCT symbol FROM tickers WHERE list_name = '${GLOBAL_LIST}'
), lookup AS (
    SELECT symbol, arg_max(exchange, seq) AS exchange
    FROM tickers WHERE list_name = 'exchange_map' AND exchange IS NOT NULL
    GROUP BY symbol
), resolved AS (
    SELECT u.symbol, coalesce(l.exchange, CASE WHEN strpos(u.symbol, '.') > 0
                                               THEN string_split(u.symbol, '.')[-1] END) AS exchange
    FROM universe u LEFT JOIN lookup l ON l.symbol = u.symbol
)
SELECT symbol, exchange FROM resolved WHERE exchange IS NOT NULL
