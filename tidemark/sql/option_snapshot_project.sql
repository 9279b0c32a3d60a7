-- Every chain row in the 17 snapshot columns.
SELECT Symbol, PnC, strike AS Strike, Expiration, lastPrice, bid, ask, change, percentChange, volume,
       openInterest, impliedVolatility, inTheMoney, contractSize, currency,
       CAST(NULL AS DOUBLE) AS PClose, quoted_at AS timestamp
FROM option_chains
