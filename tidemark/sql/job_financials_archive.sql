-- One financials document per ticker: three nested statements and the latest income quarter.
WITH clean AS (
    SELECT ticker, statement, quarter, item, max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
    FROM statement_cells GROUP BY ticker, statement, quarter, item
), quarters AS (
    SELECT ticker, statement, quarter,
           map_from_entries(list(struct_pack(key := item, value := value) ORDER BY item)) AS items
    FROM clean GROUP BY ticker, statement, quarter
), statements AS (
    SELECT ticker, statement,
           map_from_entries(list(struct_pack(key := strftime(quarter, '%m/%d/%Y'), value := items) ORDER BY quarter)) AS statement_map
    FROM quarters GROUP BY ticker, statement
), tickers_with_cells AS (
    SELECT ticker, strftime(max(quarter) FILTER (WHERE statement = 'income'), '%B %Y') AS latest_quarter
    FROM statement_cells GROUP BY ticker
)
SELECT DATE '${FINANCIALS_RUN_DATE}' AS run_date, t.ticker,
       coalesce(i.statement_map, map_from_entries(list_filter([struct_pack(key := '', value := MAP {'': 0.0})], lambda x: false))) AS income_statement_quarterly,
       coalesce(b.statement_map, map_from_entries(list_filter([struct_pack(key := '', value := MAP {'': 0.0})], lambda x: false))) AS balance_sheet_quarterly,
       coalesce(c.statement_map, map_from_entries(list_filter([struct_pack(key := '', value := MAP {'': 0.0})], lambda x: false))) AS cash_flow_quarterly,
       t.latest_quarter
FROM tickers_with_cells t
LEFT JOIN statements i ON i.ticker = t.ticker AND i.statement = 'income'
LEFT JOIN statements b ON b.ticker = t.ticker AND b.statement = 'balance'
LEFT JOIN statements c ON c.ticker = t.ticker AND c.statement = 'cashflow'
