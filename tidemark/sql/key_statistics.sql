-- Ten valuation fields per symbol from its newest usable payload up to the run date.
WITH parsed AS (
    SELECT polled_at, payload ->> 'symbol' AS symbol,
           TRY_CAST(payload ->> 'marketCap' AS DOUBLE) AS marketCap,
           TRY_CAST(payload ->> 'enterpriseValue' AS DOUBLE) AS enterpriseValue,
           TRY_CAST(payload ->> 'trailingPE' AS DOUBLE) AS trailingPE,
           TRY_CAST(payload ->> 'forwardPE' AS DOUBLE) AS forwardPE,
           TRY_CAST(payload ->> 'pegRatio' AS DOUBLE) AS pegRatio,
           TRY_CAST(payload ->> 'priceToSalesTrailing12Months' AS DOUBLE) AS priceToSalesTrailing12Months,
           TRY_CAST(payload ->> 'priceToBook' AS DOUBLE) AS priceToBook,
           TRY_CAST(payload ->> 'enterpriseToRevenue' AS DOUBLE) AS enterpriseToRevenue,
           TRY_CAST(payload ->> 'enterpriseToEbitda' AS DOUBLE) AS enterpriseToEbitda,
           TRY_CAST(payload ->> 'ebitda' AS DOUBLE) AS ebitda
    FROM (SELECT requested, polled_at, CASE WHEN coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) THEN payload END AS payload FROM quote_polls) AS polls
    WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
      AND polled_at < TIMESTAMPTZ '${FINANCIALS_RUN_DATE} 00:00:00+00' + INTERVAL 1 DAY
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC) AS rn
                   FROM parsed WHERE symbol IS NOT NULL)
    WHERE rn = 1
)
SELECT symbol AS ticker, DATE '${FINANCIALS_RUN_DATE}' AS date,
       marketCap AS "Market Cap", enterpriseValue AS "Enterprise Value", trailingPE AS "Trailing P/E",
       forwardPE AS "Forward P/E", pegRatio AS "PEG Ratio", priceToSalesTrailing12Months AS "Price/Sales (ttm)",
       priceToBook AS "Price/Book", enterpriseToRevenue AS "Enterprise/Revenue",
       enterpriseToEbitda AS "Enterprise/EBITDA", ebitda AS "EBITDA"
FROM latest
