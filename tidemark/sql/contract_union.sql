-- Both desks' positions with a desk rank.
SELECT seq, Symbol, PnC, strike, Expiration, CAST(CASE WHEN source = 'etf' THEN 0 ELSE 1 END AS INTEGER) AS rank
FROM option_positions
