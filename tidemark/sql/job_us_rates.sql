-- Rate dates after the stored maximum with the 30 series as columns.
WITH tables AS (
    SELECT url, fetched_at,
           regexp_extract(html, '(?is)<table\b[^>]*\bid\s*=\s*["'']?h15table["'']?[^>]*>(.*?)</table\s*>', 1) AS tbl
    FROM web_pages
    WHERE regexp_matches(html, '(?is)<table\b[^>]*\bid\s*=\s*["'']?h15table["'']?[^>]*>(.*?)</table\s*>')
), parts AS (
    SELECT url, fetched_at,
           list_transform(regexp_extract_all(regexp_extract(tbl, '(?is)<thead\b[^>]*>(.*?)</thead\s*>', 1),
                                             '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>', 1),
                          lambda x: trim(regexp_replace(x, '<[^>]*>', '', 'g'))) AS headers,
           regexp_extract_all(regexp_extract(tbl, '(?is)<tbody\b[^>]*>(.*?)</tbody\s*>', 1),
                              '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS rows
    FROM tables
), body_rows AS (
    SELECT url, fetched_at, headers, len(rows) AS n_rows, CAST(r - 1 AS INTEGER) AS row_pos,
           regexp_extract_all(rows[r], '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]\s*>', 1) AS cells
    FROM parts, range(1, len(rows) + 1) AS t(r)
), cells AS (
    SELECT url, fetched_at, n_rows, row_pos, headers[c] AS col_header,
           trim(regexp_replace(cells[c], '<[^>]*>', '', 'g')) AS cell
    FROM body_rows, range(1, len(cells) + 1) AS t(c)
), filtered AS (
    SELECT url, fetched_at, row_pos, col_header, cell FROM cells
    WHERE n_rows = 38 AND url LIKE '${RATE_SITE}%'
      AND row_pos NOT IN (1, 2, 6, 12, 13, 18, 19, 31)
      AND col_header <> 'Instruments' AND strpos(col_header, '*') = 0
)
, parsed AS (
    SELECT fetched_at, row_pos, ['Federal_funds', 'CP', 'NF', 'CP_NF_1_month', 'CP_NF_2_month', 'CP_NF_3_month', 'Fi', 'CP_Fi_1_month', 'CP_Fi_2_month', 'CP_Fi_3_month', 'Bank_prime_loan', 'DPCREDIT', 'U.S.', 'TBill', 'TBill_4_week', 'TBill_3_month', 'TBill_6_month', 'TBill_1_year', 'TBond', 'Nominal', 'TBond_1_month', 'TBond_3_month', 'TBond_6_month', 'TBond_1_year', 'TBond_2_year', 'TBond_3_year', 'TBond_5_year', 'TBond_7_year', 'TBond_10_year', 'TBond_20_year', 'TBond_30_year', 'Inflation', '5YTIISNK', '7YTIISNK', '10YTIINK', '20YTIINK', '30YTIINK', 'Inf_average'][row_pos + 1] AS instrument,
           CAST(try_strptime(col_header, '%Y %b %d') AS DATE) AS Date,
           CASE WHEN cell <> 'n.a.' THEN TRY_CAST(cell AS DOUBLE) END AS value
    FROM filtered
)
SELECT Date,
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'Federal_funds') AS "Federal_funds",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'CP_NF_1_month') AS "CP_NF_1_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'CP_NF_2_month') AS "CP_NF_2_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'CP_NF_3_month') AS "CP_NF_3_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'CP_Fi_1_month') AS "CP_Fi_1_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'CP_Fi_2_month') AS "CP_Fi_2_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'CP_Fi_3_month') AS "CP_Fi_3_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'Bank_prime_loan') AS "Bank_prime_loan",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'DPCREDIT') AS "DPCREDIT",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBill_4_week') AS "TBill_4_week",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBill_3_month') AS "TBill_3_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBill_6_month') AS "TBill_6_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBill_1_year') AS "TBill_1_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_1_month') AS "TBond_1_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_3_month') AS "TBond_3_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_6_month') AS "TBond_6_month",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_1_year') AS "TBond_1_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_2_year') AS "TBond_2_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_3_year') AS "TBond_3_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_5_year') AS "TBond_5_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_7_year') AS "TBond_7_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_10_year') AS "TBond_10_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_20_year') AS "TBond_20_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'TBond_30_year') AS "TBond_30_year",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = '5YTIISNK') AS "5YTIISNK",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = '7YTIISNK') AS "7YTIISNK",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = '10YTIINK') AS "10YTIINK",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = '20YTIINK') AS "20YTIINK",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = '30YTIINK') AS "30YTIINK",
       arg_max_null(value, fetched_at) FILTER (WHERE instrument = 'Inf_average') AS "Inf_average"
FROM parsed WHERE Date IS NOT NULL AND Date > DATE '${RATES_STORED_MAX}'
GROUP BY Date
