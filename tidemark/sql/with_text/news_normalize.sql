-- One row per news item per response with the article text of its link.
WITH items AS (
    SELECT ticker, run_date, polled_at, CAST(n.pos - 1 AS INTEGER) AS pos, n.item.uuid AS id,
           n.item.title AS title, n.item.link AS link, n.item.publisher AS publisher,
           n.item.providerPublishTime AS providerPublishTime,
           coalesce(n.item.relatedTickers, CAST([] AS VARCHAR[])) AS tags
    FROM news_feed, unnest(list_transform(news, lambda x, i: {'pos': i, 'item': x})) AS u(n)
), texts AS (
    SELECT url, arg_max(article_text(html), fetched_at) AS full_text
    FROM web_pages WHERE url NOT LIKE '${RATE_SITE}%' GROUP BY url
)
SELECT i.ticker, i.run_date, i.polled_at, i.pos, i.id, i.title, i.link, i.publisher, i.providerPublishTime,
       i.tags, coalesce(t.full_text, '') AS full_text
FROM items i LEFT JOIN texts t ON t.url = i.link
