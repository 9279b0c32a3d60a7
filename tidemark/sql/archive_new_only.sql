-- Items of responses from the cut on whose key was not archived before it; first arrival wins.
WITH items AS (
    SELECT run_date, ticker, polled_at, n.pos, n.item.uuid AS id
    FROM news_feed, unnest(list_transform(news, lambda x, i: {'pos': i, 'item': x})) AS u(n)
), archived AS (
    SELECT DISTINCT run_date, ticker, id FROM items WHERE polled_at < TIMESTAMPTZ '${NEWS_CUT}+00'
), batch AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, ticker, id ORDER BY polled_at, pos) AS rn
    FROM items WHERE polled_at >= TIMESTAMPTZ '${NEWS_CUT}+00'
)
SELECT b.run_date, b.ticker, b.id, b.polled_at FROM batch b
WHERE b.rn = 1 AND NOT EXISTS (
    SELECT 1 FROM archived a
    WHERE a.run_date = b.run_date AND a.ticker = b.ticker AND a.id IS NOT DISTINCT FROM b.id)
