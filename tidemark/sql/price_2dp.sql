-- Strikes as two-decimal text rounded on the exact binary value.
SELECT seq, printf('%.2f', strike) AS s2 FROM option_positions
