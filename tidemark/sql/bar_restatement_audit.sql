-- Bars landed more than once whose close differs between landings.
SELECT symbol, "interval", bar_time,
       arg_min_null(close, fetched_at) AS first_close, arg_max_null(close, fetched_at) AS last_close,
       count(*) AS landings
FROM bar_feed
GROUP BY symbol, "interval", bar_time
HAVING count(*) > 1
   AND count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) > 1
