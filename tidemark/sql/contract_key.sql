-- Contract key text Symbol-PnC-strike-Expiration for each position.
SELECT seq, concat_ws('-', Symbol, PnC, printf('%.2f', strike), strftime(Expiration, '%Y-%m-%d')) AS key
FROM option_positions
