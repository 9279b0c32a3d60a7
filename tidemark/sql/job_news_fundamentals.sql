-- Responses of consecutive runs over the next batches of news tickers not yet done, until the list is done.
WITH RECURSIVE lines AS (
    SELECT row_number() OVER (ORDER BY seq) - 1 AS position, ticker FROM (
        SELECT seq, upper(regexp_replace(symbol,
            '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
            '', 'g')) AS ticker
        FROM tickers WHERE list_name = 'news'
    ) WHERE ticker <> ''
), runs(run, done, batch) AS (
    SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS STRUCT(position BIGINT, ticker VARCHAR)[])
    UNION ALL
    SELECT run + 1, list_concat(done, list_transform(nb, lambda x: x.ticker)), nb FROM (
        SELECT r.run, r.done,
               (SELECT coalesce(list(struct_pack(position := l.position, ticker := l.ticker) ORDER BY l.position),
                                CAST([] AS STRUCT(position BIGINT, ticker VARCHAR)[]))
                FROM (SELECT * FROM lines l2 WHERE NOT list_contains(r.done, l2.ticker)
                      ORDER BY position LIMIT ${NEWS_BATCH}) l) AS nb
        FROM runs r
        WHERE r.run = 0
           OR (len(r.batch) > 0
               AND list_max(list_transform(r.batch, lambda x: x.position)) + 1 < (SELECT count(*) FROM lines))
    )
)
SELECT DATE '${NEWS_RUN_DATE}' AS run_date,
       CASE WHEN len(batch) > 0 THEN 'success' ELSE 'no_tickers_processed' END AS status,
       list_transform(batch, lambda x: x.ticker) AS processed_tickers,
       true AS quarter_start,
       CASE WHEN list_max(list_transform(batch, lambda x: x.position)) + 1 < (SELECT count(*) FROM lines)
            THEN list_max(list_transform(batch, lambda x: x.position)) + 1 END AS next_index,
       (SELECT count(*) FROM lines) AS total_tickers
FROM runs WHERE run > 0
