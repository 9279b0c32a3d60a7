-- First position per contract key, etf desk before stock desk, with the number of other positions.
WITH keyed AS (
    SELECT seq, CASE WHEN source = 'etf' THEN 0 ELSE 1 END AS rank,
           concat_ws('-', Symbol, CASE WHEN PnC = 'P' THEN 'P' ELSE 'C' END, printf('%.2f', strike),
                     strftime(Expiration, '%Y-%m-%d')) AS key
    FROM option_positions
)
SELECT key, arg_min(seq, (rank, seq)) AS seq, count(*) - 1 AS dup_count FROM keyed GROUP BY key
