-- Newest option-history date (New York date of the poll) and its section.
SELECT CAST(timezone('America/New_York', quoted_at) AS DATE) AS Date,
       CASE WHEN PnC = 'P' THEN 'puts' ELSE 'calls' END AS section
FROM option_chains
ORDER BY Date DESC, section DESC LIMIT 1
