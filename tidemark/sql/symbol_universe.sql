-- Distinct symbols of a list with their first position, sorted.
SELECT symbol, min(seq) AS first_seq FROM tickers WHERE list_name = '${GLOBAL_LIST}'
GROUP BY symbol ORDER BY symbol
