-- Newest income-statement quarter per ticker as month name and year.
SELECT ticker, strftime(max(quarter), '%B %Y') AS latest
FROM statement_cells WHERE statement = 'income' GROUP BY ticker
