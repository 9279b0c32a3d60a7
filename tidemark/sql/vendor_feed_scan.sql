-- Landed quote payloads parsed, with payloads that are not JSON objects marked.
WITH flagged AS (
    SELECT requested, polled_at, payload,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok
    FROM quote_polls
)
SELECT requested, polled_at, ok,
       CASE WHEN ok THEN payload ->> 'symbol' END AS symbol,
       CASE WHEN ok THEN payload ->> 'quoteType' END AS quoteType,
       CASE WHEN ok THEN payload ->> 'longName' END AS longName,
       CASE WHEN ok THEN TRY_CAST(payload ->> 'previousClose' AS DOUBLE) END AS previousClose,
       CASE WHEN ok THEN TRY_CAST(payload ->> 'currentPrice' AS DOUBLE) END AS currentPrice,
       CASE WHEN ok THEN TRY_CAST(payload ->> 'bid' AS DOUBLE) END AS bid,
       CASE WHEN ok THEN TRY_CAST(payload ->> 'ask' AS DOUBLE) END AS ask,
       CASE WHEN ok THEN TRY_CAST(payload ->> 'bidSize' AS DOUBLE) END AS bidSize
FROM flagged
