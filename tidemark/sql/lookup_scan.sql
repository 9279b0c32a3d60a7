-- Symbol to exchange; the line with the highest seq wins.
SELECT symbol, arg_max(exchange, seq) AS exchange
FROM tickers WHERE list_name = 'exchange_map' AND exchange IS NOT NULL
GROUP BY symbol
