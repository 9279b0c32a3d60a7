-- The next news lines not yet done for the run date, in list order.
WITH lines AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS position, ticker FROM (
        SELECT seq, upper(regexp_replace(symbol,
            '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
            '', 'g')) AS ticker
        FROM tickers WHERE list_name = 'news'
    ) WHERE ticker <> ''
)
SELECT position, ticker FROM lines l
WHERE position >= 0
  AND NOT EXISTS (SELECT 1 FROM news_feed f WHERE f.run_date = DATE '${NEWS_RUN_DATE}' AND f.ticker = l.ticker)
ORDER BY position LIMIT ${NEWS_BATCH}
