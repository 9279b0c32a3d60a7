-- Positions expiring today or later.
SELECT seq, trade_date, Symbol, PnC, strike, Expiration, source
FROM option_positions WHERE Expiration >= DATE '${OPTION_TODAY}'
