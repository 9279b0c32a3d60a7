-- Each position matched to the newest chain quote of the same contract.
WITH positions AS (
    SELECT seq, Symbol, Expiration, strike, CASE WHEN PnC = 'P' THEN 'P' ELSE 'C' END AS side
    FROM option_positions
), matched AS (
    SELECT p.seq, p.side, c.contractSymbol, c.quoted_at, c.lastPrice, c.bid, c.ask,
           row_number() OVER (PARTITION BY p.seq ORDER BY c.quoted_at DESC, c.contractSymbol,
                              c.lastPrice, c.bid, c.ask) AS rn
    FROM positions p JOIN option_chains c
      ON c.Symbol = p.Symbol AND c.Expiration = p.Expiration AND c.PnC = p.side AND c.strike = p.strike
)
SELECT seq, side, contractSymbol, quoted_at, lastPrice, bid, ask FROM matched WHERE rn = 1
