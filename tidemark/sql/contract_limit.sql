-- Test mode: the first N live positions in desk and seq order, then deduplicated.
WITH live AS (
    SELECT *, CASE WHEN source = 'etf' THEN 0 ELSE 1 END AS rank
    FROM option_positions WHERE Expiration >= DATE '${OPTION_TODAY}'
    ORDER BY rank, seq LIMIT ${CONTRACT_LIMIT}
), keyed AS (
    SELECT seq, rank, concat_ws('-', Symbol, CASE WHEN PnC = 'P' THEN 'P' ELSE 'C' END,
                                printf('%.2f', strike), strftime(Expiration, '%Y-%m-%d')) AS key
    FROM live
)
SELECT arg_min(seq, (rank, seq)) AS seq FROM keyed GROUP BY key
