-- FX business date: New York date, one day earlier before 17:00 New York time.
SELECT bar_time,
       CAST(timezone('America/New_York', bar_time) AS DATE)
         - CASE WHEN hour(timezone('America/New_York', bar_time)) < 17 THEN 1 ELSE 0 END AS bdate
FROM (SELECT DISTINCT bar_time FROM fx_bars)
