"""DuckDB reference SQL for the ingestion and maintenance queries."""

import re

from factorloom.columns import (
    CORE_COLUMNS,
    CORE_FACTORS,
    OTHER_FACTORS,
    PANEL_SCHEMA,
    RETURN_COL,
)
from factorloom.plans.shared_sql import (
    FINITE_CORE,
    HAS_IDENTIFIERS,
    RATIO_COLUMN_PATTERN,
    RETURN_COLUMN_PATTERN,
    SELECTION_ROWS,
    finite_or_null,
    comma_join,
    whole,
    winsorized,
)

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_RECORDS = f"""(
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) != 159 THEN 'field_count'
        WHEN f[1] = 'id' THEN 'repeated_header'
        WHEN {whole("f[1]")} IS NULL THEN 'bad_id'
        WHEN {whole("f[8]", 1, 9999)} IS NULL THEN 'bad_year'
        WHEN {whole("f[9]", 1, 12)} IS NULL THEN 'bad_month' END AS reason
    FROM (SELECT *, [trim(v, ' ') FOR v IN string_split(line, ',')] AS f
          FROM panel_lines WHERE line_no > 1))"""

_PARTITIONED_DELIVERIES = "(SELECT * REPLACE (folder_year AS year, folder_month AS month) FROM panel_deliveries)"


def _cast_field(position: int, name: str) -> str:
    field = f"f[{position}]"
    return (
        {
            "bigint": whole(field),
            "int": f"({whole(field)})::INT",
            "string": f"nullif({field}, '')",
            "date": f"""CASE
            WHEN regexp_full_match({field}, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime({field}, ['%Y%m%d', '%Y-%m-%d'])::DATE END""",
            "double": f"""CASE WHEN regexp_full_match({field}, '{_DECIMAL_PATTERN}|(?i:-?inf)')
            THEN try_cast({field} AS DOUBLE) END""",
        }[PANEL_SCHEMA[name].dataType.simpleString()]
        + f" AS {name}"
    )


def cleaned(table: str, partition: str, carry: str = "") -> str:
    """Build a query that cleans the core columns of `table` within each partition."""

    def build_column_expr(name: str) -> str:
        if name not in (RETURN_COL, *CORE_FACTORS):
            return name
        expr = finite_or_null(name)
        if re.search(f"{RETURN_COLUMN_PATTERN}|{RATIO_COLUMN_PATTERN}", name):
            expr = winsorized(expr, partition)
        if re.search(RETURN_COLUMN_PATTERN, name):
            expr = f"CASE WHEN isfinite({name}) THEN least(greatest({expr}, -1), 3) END"
        return f"({expr})::FLOAT AS {name}"

    return f"""
        FROM (SELECT {carry} {comma_join(map(build_column_expr, CORE_COLUMNS))} FROM {table} WHERE {HAS_IDENTIFIERS})
        WHERE stock_ret IS NOT NULL"""


CSV_TO_PARQUET = f"""
    SELECT {comma_join(_cast_field(*entry) for entry in enumerate(CORE_COLUMNS, 1))}
    FROM {_RECORDS} WHERE reason IS NULL"""

CSV_REJECT_REPORT = f"""
    SELECT file_id, line_no, reason, len(f)::INT AS field_count, line
    FROM {_RECORDS} WHERE reason IS NOT NULL"""

CSV_COLUMN_PROFILE = f"""
    WITH classed AS (
        SELECT position, CASE
            WHEN v = '' THEN 'empty'
            WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_cast(v AS DATE) IS NOT NULL THEN 'date'
            WHEN regexp_full_match(v, '[+-]?[0-9]{{1,18}}') THEN 'whole'
            WHEN regexp_full_match(v, '{_DECIMAL_PATTERN}') OR lower(v) IN ('inf', '-inf', 'nan')
                THEN 'decimal'
            ELSE 'other' END AS class
        FROM (SELECT unnest(f) AS v, generate_subscripts(f, 1) AS position
              FROM {_RECORDS} WHERE len(f) = 159 AND f[1] != 'id'))
    SELECT position::INT AS position, {PANEL_SCHEMA.names}[position] AS column_name,
        count(*) FILTER (class = 'empty') AS empty_count,
        count(*) FILTER (class = 'date') AS date_count,
        count(*) FILTER (class = 'whole') AS whole_count,
        count(*) FILTER (class = 'decimal') AS decimal_count,
        count(*) FILTER (class = 'other') AS other_count,
        CASE count(class) - empty_count
            WHEN 0 THEN 'string' WHEN date_count THEN 'date' WHEN whole_count THEN 'bigint'
            WHEN whole_count + decimal_count THEN 'double' ELSE 'string' END AS inferred_type
    FROM range(1, 160) positions(position) LEFT JOIN classed USING (position)
    GROUP BY positions.position"""

COERCE_MONTH_KEYS = f"""
    SELECT row_id, id, coalesce(y, folder_year)::INT AS year,
        coalesce(m, folder_month)::INT AS month,
        y IS NULL AS year_from_folder, m IS NULL AS month_from_folder,
        coalesce(y != folder_year OR m != folder_month, false) AS misfiled
    FROM (SELECT *, {whole("year", 1, 9999)} AS y, {whole("month", 1, 12)} AS m
          FROM panel_deliveries)"""

CLEAN_PANEL = cleaned("stock_panel", "year, month")

PANEL_WINDOW_EXPORT = f"SELECT {FINITE_CORE} FROM {SELECTION_ROWS}"

REPLACE_RESTATED_MONTHS = f"""
    SELECT {FINITE_CORE}, NULL::INT AS delivery_no
    FROM stock_panel ANTI JOIN {_PARTITIONED_DELIVERIES} USING (year, month)
    UNION ALL
    SELECT {FINITE_CORE}, delivery_no FROM {_PARTITIONED_DELIVERIES}
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY year, month)"""

UPSERT_REVISIONS = f"""
    SELECT {FINITE_CORE}, 'original' AS origin
    FROM stock_panel ANTI JOIN {_PARTITIONED_DELIVERIES} USING (id, year, month)
    UNION ALL
    SELECT {FINITE_CORE},
        CASE WHEN EXISTS (FROM stock_panel p
                          WHERE p.id = d.id AND p.year = d.year AND p.month = d.month)
            THEN 'updated' ELSE 'inserted' END
    FROM {_PARTITIONED_DELIVERIES} d
    QUALIFY row_number()
        OVER (PARTITION BY id, year, month ORDER BY revised_at DESC, row_id DESC) = 1"""

UNION_SLICES = f"""
    SELECT {FINITE_CORE}, NULL::INT AS delivery_no,
        list_count([{comma_join(map(finite_or_null, OTHER_FACTORS))}])::INT AS other_factor_count
    FROM stock_panel
    UNION ALL SELECT {FINITE_CORE}, delivery_no, 0 FROM {_PARTITIONED_DELIVERIES}"""
