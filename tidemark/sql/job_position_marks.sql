-- Last bid of every position on each polled day from its first quote to its expiration.
WITH days AS (
    SELECT DISTINCT CAST(timezone('UTC', quoted_at) AS DATE) AS mark_date FROM option_chains
), held AS (
    SELECT *, CASE WHEN PnC = 'P' THEN 'P' ELSE 'C' END AS side FROM option_positions
), quotes AS (
    SELECT p.seq, c.quoted_at, c.bid, CAST(timezone('UTC', c.quoted_at) AS DATE) AS day
    FROM held p JOIN option_chains c
      ON c.Symbol = p.Symbol AND c.Expiration = p.Expiration AND c.PnC = p.side AND c.strike = p.strike
    WHERE c.bid IS NOT NULL AND CAST(timezone('UTC', c.quoted_at) AS DATE) >= p.trade_date
), marks AS (
    SELECT p.seq, d.mark_date, p.Symbol, p.side, p.strike, p.Expiration, q.bid, q.quoted_at,
           row_number() OVER (PARTITION BY p.seq, d.mark_date ORDER BY q.quoted_at DESC, q.bid DESC) AS rn
    FROM held p JOIN quotes q ON q.seq = p.seq
    JOIN days d ON d.mark_date >= q.day AND d.mark_date <= p.Expiration
)
SELECT seq, mark_date, Symbol, side, strike, Expiration, bid, quoted_at,
       bid - lag(bid) OVER (PARTITION BY seq ORDER BY mark_date) AS change
FROM marks WHERE rn = 1
