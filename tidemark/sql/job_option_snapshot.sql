-- Option snapshot: live deduplicated positions matched to the newest quote, with the underlying's close.
WITH live AS (
    SELECT seq, Symbol, strike, Expiration, CASE WHEN PnC = 'P' THEN 'P' ELSE 'C' END AS side,
           CASE WHEN source = 'etf' THEN 0 ELSE 1 END AS rank
    FROM option_positions
    WHERE Expiration >= CAST(timezone('America/New_York', TIMESTAMPTZ '${OPTION_AS_OF}+00') AS DATE)
), keyed AS (
    SELECT *, concat_ws('-', Symbol, side, printf('%.2f', strike), strftime(Expiration, '%Y-%m-%d')) AS key
    FROM live
), kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY rank, seq) AS rn FROM keyed)
    WHERE rn = 1
), matched AS (
    SELECT k.Symbol, k.side, k.strike, k.Expiration, c.*,
           row_number() OVER (PARTITION BY k.key ORDER BY c.quoted_at DESC, c.contractSymbol) AS mn
    FROM kept k JOIN option_chains c
      ON c.Symbol = k.Symbol AND c.Expiration = k.Expiration AND c.PnC = k.side AND c.strike = k.strike
    WHERE c.quoted_at <= TIMESTAMPTZ '${OPTION_AS_OF}+00'
), daily AS (
    SELECT symbol, bar_time, arg_max_null(close, fetched_at) AS close FROM bar_feed
    WHERE "interval" = '1d'
      AND bar_time BETWEEN TIMESTAMPTZ '${OPTION_AS_OF}+00' - INTERVAL 31 DAY AND TIMESTAMPTZ '${OPTION_AS_OF}+00'
    GROUP BY symbol, bar_time
), closes AS (
    SELECT symbol, CAST(printf('%.2f', arg_max(close, bar_time)) AS DOUBLE) AS close_2dp
    FROM daily WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY symbol
)
SELECT m.Symbol, m.side AS PnC, m.strike AS Strike, m.Expiration,
       CAST(m.lastPrice AS DOUBLE) AS lastPrice, CAST(m.bid AS DOUBLE) AS bid, CAST(m.ask AS DOUBLE) AS ask,
       CAST(m.change AS DOUBLE) AS change, CAST(m.percentChange AS DOUBLE) AS percentChange,
       CAST(m.volume AS DOUBLE) AS volume, CAST(m.openInterest AS DOUBLE) AS openInterest,
       CAST(m.impliedVolatility AS DOUBLE) AS impliedVolatility, m.inTheMoney, m.contractSize, m.currency,
       coalesce(c.close_2dp, -0.001) AS PClose, m.quoted_at AS timestamp
FROM matched m LEFT JOIN closes c ON c.symbol = m.Symbol
WHERE m.mn = 1
