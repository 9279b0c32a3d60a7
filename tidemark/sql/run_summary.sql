-- Per run date: news lines processed, remaining and total, next position and status.
WITH lines AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS position, ticker FROM (
        SELECT seq, upper(regexp_replace(symbol,
            '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
            '', 'g')) AS ticker
        FROM tickers WHERE list_name = 'news'
    ) WHERE ticker <> ''
), runs AS (
    SELECT DISTINCT run_date FROM news_feed
), flags AS (
    SELECT r.run_date, l.position,
           EXISTS (SELECT 1 FROM news_feed f WHERE f.run_date = r.run_date AND f.ticker = l.ticker) AS done
    FROM runs r, lines l
)
SELECT r.run_date,
       CASE WHEN (SELECT count(*) FROM lines) - count(f.position) FILTER (WHERE f.done) = 0
            THEN 'complete' ELSE 'partial' END AS status,
       count(f.position) FILTER (WHERE f.done) AS processed,
       (SELECT count(*) FROM lines) - count(f.position) FILTER (WHERE f.done) AS remaining,
       (SELECT count(*) FROM lines) AS total,
       coalesce(min(f.position) FILTER (WHERE NOT f.done), (SELECT count(*) FROM lines)) AS next_index
FROM runs r LEFT JOIN flags f ON f.run_date = r.run_date
GROUP BY r.run_date
