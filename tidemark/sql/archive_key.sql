-- Relative archive path of each distinct news item key.
SELECT run_date, ticker, id,
       concat_ws('/', 'news', '${NEWS_SOURCE}', strftime(run_date, '%Y-%m-%d'), ticker, id || '.json') AS path
FROM (SELECT DISTINCT run_date, ticker, unnest(news).uuid AS id FROM news_feed)
