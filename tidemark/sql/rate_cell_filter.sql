-- Value cells of 38-row rate tables: heading rows, the label column and starred columns dropped.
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
      AND coalesce(col_header, '') <> 'Instruments' AND strpos(coalesce(col_header, ''), '*') = 0
)
SELECT * FROM filtered
