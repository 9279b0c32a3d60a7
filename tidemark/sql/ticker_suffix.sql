-- Text after the last dot of each symbol, null without a dot.
SELECT symbol, CASE WHEN strpos(symbol, '.') > 0 THEN string_split(symbol, '.')[-1] END AS suffix
FROM (SELECT DISTINCT symbol FROM tickers)
