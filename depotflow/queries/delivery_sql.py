"""Shared DuckDB SQL that parses and validates the archived delivery."""

from depotflow.sources.layouts import LAYOUTS

_SQL_TYPES = {
    "text": "VARCHAR",
    "number": "DOUBLE",
    "money": "DECIMAL(18, 2)",
    "date": "TIMESTAMP",
    "year": "INT",
    "month": "INT",
}
_REQUIRED_FIELDS = ", ".join(
    f"('{folder}', '{field.header}', '{field.kind}')"
    for folder, layout in LAYOUTS.items()
    for field in layout.fields
)

VALIDATED_LINES = f"""
WITH required(folder, header, kind) AS (VALUES {_REQUIRED_FIELDS}),
lines AS (
    SELECT *, regexp_extract(file_name, '^([^/]*)/', 1) AS folder,
           CASE folder WHEN 'stock' THEN 3 ELSE 1 END AS header_line,
           CASE WHEN line_no = header_line THEN regexp_replace(line_text, '^' || chr(65279), '')
                ELSE line_text END || ',' AS record
    FROM export_lines),
records AS (
    SELECT *, CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)*') THEN
               [NULLIF(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM lines),
data AS (
    SELECT d.*, h.fields AS names
    FROM records d LEFT JOIN records h ON h.file_name = d.file_name AND h.line_no = d.header_line
    WHERE d.line_no > d.header_line AND d.line_text <> ''),
cells AS (
    SELECT file_name, line_no, kind, len([n FOR n IN names IF n = header]) AS occurrences,
           fields[list_position(names, header)] AS cell
    FROM data JOIN required USING (folder)),
verdicts AS (
    SELECT file_name, line_no, bool_and(occurrences = 1) AS has_header,
           bool_and(cell IS NULL OR CASE kind
               WHEN 'number' THEN regexp_full_match(cell, '-?\\d{{1,15}}(\\.\\d+)?')
               WHEN 'money' THEN regexp_full_match(cell, '-?\\d{{1,15}}(\\.\\d\\d?)?')
               WHEN 'date' THEN cell >= '0001' AND regexp_full_match(
                   cell, '\\d{{4}}-\\d\\d-\\d\\d( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
                   AND try_cast(cell AS TIMESTAMP) IS NOT NULL
               WHEN 'text' THEN true
               ELSE regexp_full_match(cell, '\\d+') AND coalesce(try_cast(cell AS DOUBLE), 0)
                   BETWEEN 1 AND CASE kind WHEN 'year' THEN 9999 ELSE 12 END END) AS fits
    FROM cells GROUP BY ALL)
SELECT file_name, line_no, line_text, folder, names, fields,
       CASE WHEN NOT coalesce(has_header, false) THEN 'header'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
            WHEN NOT fits THEN 'value' END AS reason
FROM data LEFT JOIN verdicts USING (file_name, line_no)
"""


def accepted(folder: str) -> str:
    """Return SQL that selects a folder's valid lines as typed rows."""
    columns = ", ".join(
        f"try_cast(fields[list_position(names, '{header}')] AS {_SQL_TYPES[kind]}) AS {column}"
        for header, column, kind in LAYOUTS[folder].fields
    )
    return f"""
    SELECT file_name, line_no, {columns} FROM checked WHERE folder = '{folder}' AND reason IS NULL
    """


VALIDATED_LINES_CTE = f"checked AS MATERIALIZED ({VALIDATED_LINES})"

STOCK_ROWS = f"""
SELECT * FROM (
    SELECT * REPLACE (
        last_value(warehouse IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no)
        AS warehouse)
    FROM ({accepted("stock")}))
WHERE code IS NOT NULL
"""

DELIVERED_TABLE_CTES = f"""
{VALIDATED_LINES_CTE},
sales_journal AS ({accepted("sales")}),
closing_stock AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_no, * FROM ({STOCK_ROWS})
    WHERE warehouse IS NOT NULL),
evaluation AS ({accepted("evaluation")}),
box_sizes AS ({accepted("boxes")}),
reserves AS ({accepted("reserves")}),
blocked_codes AS ({accepted("blocked")})
"""
