-- One desk's live positions.
SELECT seq, Symbol, PnC, strike, Expiration FROM option_positions
WHERE source = '${SCAN_DESK}' AND Expiration >= DATE '${OPTION_TODAY}' ORDER BY seq
