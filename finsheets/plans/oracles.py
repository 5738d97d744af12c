"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes the same result as the job of the same name, straight
from the input tables registered as views (``landing_files``,
``workbook_sheets``, ``sheet_rows``, ``ledger_files``, ``sheet_layouts``).
The tests run both and compare.  Jobs that replay deliveries one after
another, parse CSV text or write files are checked in other ways (brute-force
replays and round trips) and have no entry here.
"""

from __future__ import annotations

from finsheets.functions.cells import PERIODS

_PERIOD_VALUES = ", ".join(f"('{p}', {7 + i}, {i})" for i, p in enumerate(PERIODS))

# Workbooks routed to the statement feeds, with year text and sheet names.
_FEED_BOOKS = """
feed_books AS (
  SELECT l.path, l.file_name, l.modified_at, string_split(l.path, '/')[-2] AS Entity, f.feed,
         substr(split_part(split_part(l.file_name, '_', 3), '.', 1), 2, 4) AS ytxt
  FROM landing_files l, (VALUES ('A', 'Data_A'), ('E', 'Data_E'), ('P', 'Data_P')) f(feed, pat)
  WHERE contains(l.file_name, f.pat)
),
books AS (
  SELECT path, file_name, modified_at, Entity, feed, ytxt,
         CASE WHEN regexp_full_match(ytxt, '[0-9]{4}') THEN CAST(ytxt AS INTEGER) END AS Year,
         CASE WHEN feed = 'P' THEN 'P' ELSE 'A' END || ytxt AS statement_sheet,
         'Cost' || CASE WHEN feed = 'P' THEN 'P' ELSE 'A' END || ytxt AS cost_sheet
  FROM feed_books
)"""


def _sheet_rows(layout: str, sheet_col: str) -> str:
    return f"""
{layout}_rows AS (
  SELECT b.path, b.Entity, b.feed, b.Year, r.sheet, r.row_no, r.cells
  FROM sheet_rows r JOIN books b ON r.path = b.path AND r.sheet = b.{sheet_col}
),
{layout}_block_rows AS (
  SELECT DISTINCT unnest(range(row_from, row_to + 1)) AS row_no FROM sheet_layouts WHERE layout = '{layout}'
),
{layout}_in_blocks AS (
  SELECT * FROM {layout}_rows WHERE row_no IN (SELECT row_no FROM {layout}_block_rows)
)"""


def _zero(c: str) -> str:
    return f"COALESCE({c}.kind = 'number' AND TRY_CAST({c}.value AS DOUBLE) = 0, false)"


_STATEMENT_REASON = f"CASE WHEN cells[4] IS NULL THEN 'blank account' WHEN {_zero('cells[4]')} THEN 'zero account' END"
_COST_REASON = (f"CASE WHEN cells[5] IS NULL THEN 'blank unit' WHEN {_zero('cells[2]')} THEN 'zero line' "
                f"WHEN {_zero('cells[5]')} THEN 'zero unit' END")

_AMOUNT = ("CASE WHEN cells[p.col].kind = 'number' THEN COALESCE(TRY_CAST(cells[p.col].value AS DECIMAL(20,4)), 0) "
           "ELSE CAST(0 AS DECIMAL(20,4)) END")

STATEMENT_FACTS = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('statement', 'statement_sheet')}
SELECT path, Entity, feed, Year, row_no, cells[2].value AS Line_No, cells[3].value AS Dimension,
       cells[4].value AS Account, p.label AS Month, {_AMOUNT} AS Amount
FROM statement_in_blocks, (VALUES {_PERIOD_VALUES}) p(label, col, ord)
WHERE {_STATEMENT_REASON} IS NULL
"""

COST_FACTS = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('cost', 'cost_sheet')}
SELECT path, Entity, feed, Year, row_no, cells[2].value AS Line_No, cells[3].value AS Dimension,
       cells[4].value AS Items, cells[5].value AS Unit, p.label AS Month, {_AMOUNT} AS Amount
FROM cost_in_blocks, (VALUES {_PERIOD_VALUES}) p(label, col, ord)
WHERE {_COST_REASON} IS NULL
"""

STATEMENT_HASHES = f"""
WITH facts AS ({STATEMENT_FACTS})
SELECT path, row_no, Month,
       sha256(concat_ws('_', Line_No, Dimension, lpad(CAST(Year AS VARCHAR), 4, '0'), Month)) AS src_hash_key,
       sha256(concat_ws('_', Account, CAST(Amount AS VARCHAR))) AS src_hash_diff
FROM facts
"""

STATEMENT_BLOCK_ROWS = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('statement', 'statement_sheet')}, {_sheet_rows('cost', 'cost_sheet')},
blocks AS (
  SELECT DISTINCT layout, block, unnest(range(row_from, row_to + 1)) AS row_no FROM sheet_layouts
)
SELECT r.path, r.sheet, 'statement' AS layout, b.block, r.row_no
FROM statement_rows r JOIN blocks b ON b.layout = 'statement' AND b.row_no = r.row_no
UNION ALL
SELECT r.path, r.sheet, 'cost' AS layout, b.block, r.row_no
FROM cost_rows r JOIN blocks b ON b.layout = 'cost' AND b.row_no = r.row_no
"""

STATEMENT_REJECTED_ROWS = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('statement', 'statement_sheet')}
SELECT path, row_no, {_STATEMENT_REASON} AS reason FROM statement_in_blocks WHERE {_STATEMENT_REASON} IS NOT NULL
"""

COST_REJECTED_ROWS = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('cost', 'cost_sheet')}
SELECT path, row_no, {_COST_REASON} AS reason FROM cost_in_blocks WHERE {_COST_REASON} IS NOT NULL
"""

BLOCK_COVERAGE_REPORT = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('statement', 'statement_sheet')}, {_sheet_rows('cost', 'cost_sheet')},
blocks AS (
  SELECT DISTINCT layout, block, unnest(range(row_from, row_to + 1)) AS row_no FROM sheet_layouts
),
tagged AS (
  SELECT r.path, r.sheet, 'statement' AS layout, b.block, r.row_no, ({_STATEMENT_REASON}) IS NULL AS kept
  FROM statement_rows r JOIN blocks b ON b.layout = 'statement' AND b.row_no = r.row_no
  UNION ALL
  SELECT r.path, r.sheet, 'cost' AS layout, b.block, r.row_no, ({_COST_REASON}) IS NULL AS kept
  FROM cost_rows r JOIN blocks b ON b.layout = 'cost' AND b.row_no = r.row_no
)
SELECT path, sheet, layout, block, count(*) AS rows_present, count(*) FILTER (WHERE kept) AS rows_kept,
       min(row_no) AS first_row, max(row_no) AS last_row
FROM tagged GROUP BY path, sheet, layout, block
"""

DUPLICATE_KEYS_IN_DELIVERY = f"""
WITH facts AS ({STATEMENT_FACTS})
SELECT path, Entity, feed, Year, Line_No, Dimension, Month, count(*) AS n_facts,
       count(DISTINCT {{'a': Account, 'b': Amount}}) AS n_distinct
FROM facts GROUP BY path, Entity, feed, Year, Line_No, Dimension, Month HAVING count(*) > 1
"""

RESTATEMENT_CHANGES = f"""
WITH {_FEED_BOOKS}, facts AS ({STATEMENT_FACTS}),
unique_facts AS (
  SELECT path, Entity, feed, Year, Line_No, Dimension, Month, any_value(Account) AS Account, any_value(Amount) AS Amount
  FROM facts GROUP BY path, Entity, feed, Year, Line_No, Dimension, Month HAVING count(*) = 1
),
deliveries AS (
  SELECT b.path, b.Entity, b.feed, b.Year, b.modified_at FROM books b
  WHERE EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.path = b.path AND w.sheet = b.statement_sheet)
),
pairs AS (
  SELECT path AS new_path,
         lag(path) OVER (PARTITION BY Entity, feed, Year ORDER BY modified_at, path) AS old_path
  FROM deliveries
)
SELECT n.Entity, n.feed, n.Year, n.Line_No, n.Dimension, n.Month,
       o.Account AS old_account, n.Account AS new_account, o.Amount AS old_amount, n.Amount AS new_amount,
       p.old_path, p.new_path
FROM pairs p
JOIN unique_facts n ON n.path = p.new_path
JOIN unique_facts o ON o.path = p.old_path AND o.Line_No IS NOT DISTINCT FROM n.Line_No
     AND o.Dimension IS NOT DISTINCT FROM n.Dimension AND o.Month = n.Month
WHERE o.Account IS DISTINCT FROM n.Account OR o.Amount IS DISTINCT FROM n.Amount
"""

MULTI_RANGE_EXTRACT = f"""
WITH {_FEED_BOOKS}, {_sheet_rows('statement', 'statement_sheet')}
SELECT path, row_no, {", ".join(f"cells[{i + 2}].value AS c{i + 1:02d}" for i in range(36))}
FROM statement_rows WHERE row_no BETWEEN 6 AND 10 OR row_no BETWEEN 506 AND 508
"""

READ_SHEET = f"""
WITH {_FEED_BOOKS}
SELECT r.path, r.sheet, r.sheet_index, r.row_no, r.cells
FROM sheet_rows r JOIN books b ON r.path = b.path AND r.sheet = b.statement_sheet
"""

_ROUTES = """
named AS (SELECT path, file_name, string_split(path, '/')[-2] AS Entity FROM landing_files),
matched AS (
  SELECT path, Entity, 'feed_a' AS route FROM named WHERE contains(file_name, 'Data_A')
  UNION ALL SELECT path, Entity, 'feed_e' FROM named WHERE contains(file_name, 'Data_E')
  UNION ALL SELECT path, Entity, 'feed_p' FROM named WHERE contains(file_name, 'Data_P')
  UNION ALL SELECT path, Entity, 'rates' FROM named WHERE contains(file_name, 'Exchange rate')
  UNION ALL SELECT path, Entity, 'ratio' FROM named WHERE contains(file_name, 'Ratio Pack')
  UNION ALL SELECT path, Entity, 'gl' FROM named WHERE starts_with(file_name, 'GL_') AND ends_with(file_name, '.csv')
  UNION ALL SELECT path, Entity, 'bs' FROM named WHERE starts_with(file_name, 'BS_') AND ends_with(file_name, '.csv')
  UNION ALL SELECT path, Entity, 'ps' FROM named WHERE starts_with(file_name, 'PS_') AND ends_with(file_name, '.csv')
),
routes AS (
  SELECT * FROM matched
  UNION ALL SELECT path, Entity, 'none' FROM named WHERE path NOT IN (SELECT path FROM matched)
)"""

ROUTE_FILES = f"""
WITH {_ROUTES}
SELECT path, Entity, route FROM routes
"""

FIRST_MATCHING_FILE = f"""
WITH {_ROUTES},
ranked AS (
  SELECT r.Entity, r.route, r.path,
         row_number() OVER (PARTITION BY r.Entity, r.route ORDER BY n.file_name, r.path) AS rn,
         count(*) OVER (PARTITION BY r.Entity, r.route) AS n_files
  FROM routes r JOIN named n ON r.path = n.path WHERE r.route <> 'none'
)
SELECT Entity, route, path, n_files FROM ranked WHERE rn = 1
"""

DELIVERY_CATALOG = f"""
WITH {_FEED_BOOKS}
SELECT b.path, b.Entity, b.feed, b.Year,
       CASE WHEN regexp_full_match(substr(b.file_name, 1, 8), '[0-9]{{8}}')
            THEN CAST(try_strptime(substr(b.file_name, 1, 8), '%Y%m%d') AS DATE) END AS delivery_date,
       b.statement_sheet, b.cost_sheet,
       EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.path = b.path AND w.sheet = b.statement_sheet) AS has_statement,
       EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.path = b.path AND w.sheet = b.cost_sheet) AS has_cost
FROM books b
"""

LATEST_DELIVERY_PER_FEED_YEAR = f"""
WITH {_FEED_BOOKS},
with_sheet AS (
  SELECT b.* FROM books b WHERE EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.path = b.path AND w.sheet = b.statement_sheet)
),
ranked AS (
  SELECT Entity, feed, Year, path,
         row_number() OVER (PARTITION BY Entity, feed, Year ORDER BY file_name DESC, path DESC) AS rn,
         count(*) OVER (PARTITION BY Entity, feed, Year) AS n_files
  FROM with_sheet
)
SELECT Entity, feed, Year, path, n_files FROM ranked WHERE rn = 1
"""

READ_ERRORS = f"""
WITH {_FEED_BOOKS},
expected AS (
  SELECT path, 'feed_' || lower(feed) AS route, statement_sheet AS expected_sheet FROM books
  UNION ALL SELECT path, 'feed_' || lower(feed), cost_sheet FROM books
  UNION ALL SELECT path, 'rates', NULLIF(regexp_extract(file_name, '([0-9]{{4}})', 1), '') FROM landing_files
            WHERE contains(file_name, 'Exchange rate')
  UNION ALL SELECT path, 'ratio', 'Fin Ratio BS' FROM landing_files WHERE contains(file_name, 'Ratio Pack')
),
judged AS (
  SELECT e.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.path = e.path) THEN 'unreadable'
    WHEN NOT EXISTS (SELECT 1 FROM workbook_sheets w WHERE w.path = e.path AND w.sheet = e.expected_sheet)
      THEN 'missing sheet' END AS error
  FROM expected e
)
SELECT path, route, expected_sheet, error FROM judged WHERE error IS NOT NULL
"""

# Rate sheets: the sheet named by the first four digits of the file name.
_RATE_ROWS = """
rate_books AS (
  SELECT path, string_split(path, '/')[-2] AS Entity, regexp_extract(file_name, '([0-9]{4})', 1) AS sheet
  FROM landing_files WHERE contains(file_name, 'Exchange rate')
),
rate_rows AS (
  SELECT r.path, b.Entity, r.row_no, r.cells FROM sheet_rows r JOIN rate_books b ON r.path = b.path AND r.sheet = b.sheet
),
rate_cols AS (
  SELECT h.path, c AS col_no, row_number() OVER (PARTITION BY h.path ORDER BY c) - 1 AS k, h.cells[c].value AS type_text
  FROM rate_rows h, range(2, 26) t(c) WHERE h.row_no = 3 AND h.cells[c] IS NOT NULL
),
rate_labels AS (
  SELECT h.path, row_number() OVER (PARTITION BY h.path ORDER BY c) - 1 AS j, h.cells[c].value AS label
  FROM rate_rows h, range(2, 26) t(c) WHERE h.row_no = 2 AND h.cells[c] IS NOT NULL
),
header_columns AS (
  SELECT c.path, c.col_no, c.k, l.label AS Currency, regexp_replace(f.type_text, '[0-9]+$', '') AS Currency_Type
  FROM rate_cols c
  JOIN rate_cols f ON f.path = c.path AND f.k = c.k % 3
  LEFT JOIN rate_labels l ON l.path = c.path AND l.j = c.k // 3
),
month_rows AS (
  SELECT * FROM rate_rows WHERE row_no >= 4 AND cells[1] IS NOT NULL
),
missing AS (
  SELECT m.path, m.row_no, count(*) FILTER (WHERE m.cells[h.col_no].kind IS DISTINCT FROM 'number') AS missing
  FROM month_rows m JOIN header_columns h ON h.path = m.path GROUP BY m.path, m.row_no
)"""

RATE_HEADER_COLUMNS = f"""
WITH {_RATE_ROWS}
SELECT path, col_no, Currency, Currency_Type FROM header_columns
"""

RATE_FACTS = f"""
WITH {_RATE_ROWS},
titles AS (SELECT path, trim(right(cells[1].value, 4)) AS Year FROM rate_rows WHERE row_no = 2)
SELECT m.path, m.Entity, t.Year, m.cells[1].value AS Month, h.Currency, h.Currency_Type,
       CAST(m.cells[h.col_no].value AS DECIMAL(30,10)) AS Conversion_Rate
FROM month_rows m
JOIN missing x ON x.path = m.path AND x.row_no = m.row_no AND x.missing = 0
JOIN header_columns h ON h.path = m.path
LEFT JOIN titles t ON t.path = m.path
"""

RATE_INCOMPLETE_MONTHS = f"""
WITH {_RATE_ROWS}
SELECT m.path, m.row_no, m.cells[1].value AS Month, CAST(x.missing AS INTEGER) AS missing
FROM month_rows m JOIN missing x ON x.path = m.path AND x.row_no = m.row_no WHERE x.missing > 0
"""

READ_WINDOW = f"""
WITH {_RATE_ROWS}
SELECT path, row_no, cells[1] AS month_cell, [cells[c] FOR c IN range(2, 26)] AS rates
FROM rate_rows WHERE row_no BETWEEN 4 AND 15
"""

_RATIO_RANGE = """
ratio_rows AS (
  SELECT r.path, r.row_no, r.cells FROM sheet_rows r JOIN landing_files l ON r.path = l.path
  WHERE contains(l.file_name, 'Ratio Pack') AND r.sheet = 'Fin Ratio BS'
),
ratio_range AS (
  SELECT path, row_no, [cells[c] FOR c IN range(2, 147)] AS cells FROM ratio_rows
  WHERE row_no BETWEEN 4 AND 286 AND len(list_filter([cells[c] FOR c IN range(2, 147)], lambda x: x IS NOT NULL)) > 0
),
header_cells AS (
  SELECT path, p - 1 AS position, COALESCE(cells[p].value, '_c' || CAST(p - 1 AS VARCHAR)) AS base
  FROM ratio_range, range(1, 146) t(p) WHERE row_no = 4
),
header AS (
  SELECT path, position,
         CASE WHEN rn = 1 THEN base ELSE base || '.' || CAST(rn - 1 AS VARCHAR) END AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY path, base ORDER BY position) AS rn FROM header_cells)
)"""

READ_RANGE = f"""
WITH {_RATIO_RANGE}
SELECT path, row_no, cells FROM ratio_range
"""

PROMOTE_HEADER = f"""
WITH {_RATIO_RANGE}
SELECT path, CAST(position AS INTEGER) AS position, name FROM header
"""

INFER_TYPES = f"""
WITH {_RATIO_RANGE},
data_cells AS (
  SELECT path, p - 1 AS position, cells[p] AS c FROM ratio_range, range(1, 146) t(p)
  WHERE row_no >= 5 AND cells[p] IS NOT NULL
),
kinds AS (
  SELECT path, position,
         bool_and(c.kind = 'number' AND TRY_CAST(c.value AS DOUBLE) IS NOT NULL
                  AND TRY_CAST(c.value AS DOUBLE) = floor(TRY_CAST(c.value AS DOUBLE))
                  AND abs(TRY_CAST(c.value AS DOUBLE)) <= 9.2e18) AS whole,
         bool_and(c.kind = 'number') AS num, bool_and(c.kind = 'bool') AS bool,
         bool_and(c.kind = 'date') AS date
  FROM data_cells GROUP BY path, position
)
SELECT h.path, CAST(h.position AS INTEGER) AS position, h.name,
       CASE WHEN k.whole THEN 'bigint' WHEN k.num THEN 'double' WHEN k.bool THEN 'boolean'
            WHEN k.date THEN 'timestamp' ELSE 'string' END AS type
FROM header h LEFT JOIN kinds k ON k.path = h.path AND k.position = h.position
"""

LEDGER_RANGE_EXTRACT = f"""
WITH {_RATIO_RANGE},
cols AS (
  SELECT path,
         min(position) FILTER (WHERE base = 'ID') + 1 AS id_pos,
         min(position) FILTER (WHERE base = 'Description') + 1 AS name_pos,
         min(position) FILTER (WHERE base = 'G0000 - Statutory View') + 1 AS amount_pos
  FROM header_cells GROUP BY path
),
periods AS (
  SELECT path, CASE WHEN cells[2].kind = 'number'
                    THEN printf('%.2f', CAST(cells[2].value AS DECIMAL(38,10))) ELSE cells[2].value END AS year_month
  FROM ratio_rows WHERE row_no = 8
)
SELECT r.path, r.row_no,
       CASE WHEN r.cells[c.id_pos].kind = 'number'
                 AND TRY_CAST(r.cells[c.id_pos].value AS DOUBLE) = floor(TRY_CAST(r.cells[c.id_pos].value AS DOUBLE))
            THEN TRY_CAST(TRY_CAST(r.cells[c.id_pos].value AS DECIMAL(38,10)) AS BIGINT) END AS gl_account_number,
       r.cells[c.name_pos].value AS gl_account_name,
       CASE WHEN r.cells[c.amount_pos].kind = 'number' THEN TRY_CAST(r.cells[c.amount_pos].value AS DOUBLE) END AS amount,
       p.year_month
FROM ratio_range r JOIN cols c ON c.path = r.path LEFT JOIN periods p ON p.path = r.path
WHERE r.row_no > 4
"""

ORACLES = {
    "statement_facts": STATEMENT_FACTS,
    "cost_facts": COST_FACTS,
    "statement_hashes": STATEMENT_HASHES,
    "statement_block_rows": STATEMENT_BLOCK_ROWS,
    "statement_rejected_rows": STATEMENT_REJECTED_ROWS,
    "cost_rejected_rows": COST_REJECTED_ROWS,
    "block_coverage_report": BLOCK_COVERAGE_REPORT,
    "duplicate_keys_in_delivery": DUPLICATE_KEYS_IN_DELIVERY,
    "restatement_changes": RESTATEMENT_CHANGES,
    "read_sheet": READ_SHEET,
    "route_files": ROUTE_FILES,
    "first_matching_file": FIRST_MATCHING_FILE,
    "delivery_catalog": DELIVERY_CATALOG,
    "latest_delivery_per_feed_year": LATEST_DELIVERY_PER_FEED_YEAR,
    "read_errors": READ_ERRORS,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLES)
