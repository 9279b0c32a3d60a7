-- Regional symbols that are not blacklisted, distinct and sorted.
SELECT symbol FROM (
    SELECT DISTINCT symbol FROM tickers WHERE list_name = '${REGION}'
    EXCEPT
    SELECT symbol FROM tickers WHERE list_name = 'blacklist'
) ORDER BY symbol
