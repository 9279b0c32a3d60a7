-- Close of the last bar ended before each article, and of the 13th bar started after it.
WITH closes AS (
    SELECT * FROM (
        SELECT symbol, bar_time, close,
               row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, close DESC NULLS LAST) AS rn
        FROM bar_feed WHERE "interval" = '30m')
    WHERE rn = 1 AND close IS NOT NULL
), later AS (
    SELECT symbol, bar_time, close, lead(close, 12) OVER (PARTITION BY symbol ORDER BY bar_time) AS after FROM closes
), items AS (
    SELECT ticker, unnest(news) AS item FROM news_feed
), articles AS (
    SELECT ticker, item.uuid AS uuid, to_timestamp(min(item.providerPublishTime)) AS published
    FROM items WHERE item.uuid IS NOT NULL AND item.providerPublishTime IS NOT NULL
      AND ticker IN (SELECT symbol FROM closes)
    GROUP BY ALL
), priced AS (
    SELECT a.ticker, a.uuid, a.published,
           (SELECT arg_max(c.close, c.bar_time) FROM closes c
            WHERE c.symbol = a.ticker AND c.bar_time + INTERVAL 30 MINUTE <= a.published) AS price_before,
           (SELECT arg_min_null(l.after, l.bar_time) FROM later l
            WHERE l.symbol = a.ticker AND l.bar_time >= a.published) AS price_after
    FROM articles a
)
SELECT *, CASE WHEN price_before <> 0 THEN price_after / price_before - 1 END AS reaction FROM priced
