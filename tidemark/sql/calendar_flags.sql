-- Run-gate flags of each poll time.
SELECT polled_at,
       (hour(timezone('America/New_York', polled_at)) * 60 + minute(timezone('America/New_York', polled_at)))
           BETWEEN 570 AND 959 AS in_session,
       isodow(CAST(timezone('America/New_York', polled_at) AS DATE)) <= 5 AS weekday,
       day(timezone('UTC', polled_at)) = 1 AND month(timezone('UTC', polled_at)) IN (1, 4, 7, 10) AS quarter_start
FROM (SELECT DISTINCT polled_at FROM quote_polls)
