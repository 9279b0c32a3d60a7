-- Each ticker's statement as quarter text to line item to value.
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
)
SELECT ticker, statement, statement_map FROM statements
