"""DuckDB definitions of the profiling queries."""

from factorloom.columns import CORE_COLUMNS, CORE_FACTORS, FACTORS, RETURN_COL
from factorloom.plans.shared_sql import (
    HAS_IDENTIFIERS,
    RATIO_COLUMN_PATTERN,
    RETURN_COLUMN_PATTERN,
    cells,
    finite_or_null,
    comma_join,
    winsorized,
)

PANEL_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY date, id, gvkey, iid, excntry, stock_ret)::INT AS position, *
    FROM (SELECT date, id, gvkey, iid, excntry, {finite_or_null(RETURN_COL)} AS stock_ret FROM stock_panel)
    QUALIFY position <= 100"""

MONTH_CATALOG = """
    WITH calendar AS (
        SELECT year(day)::INT AS year, month(day)::INT AS month, strftime(day, '%Y-%m') AS label
        FROM (SELECT unnest(generate_series(min(make_date(year, month, 1)),
                  max(make_date(year, month, 1)), INTERVAL 1 MONTH)) AS day FROM stock_panel)),
    sized AS (
        SELECT year, month, year * 100 + month AS month_key, label,
            count(id) AS row_count, count(DISTINCT id) AS securities
        FROM calendar LEFT JOIN stock_panel USING (year, month) GROUP BY ALL)
    SELECT *, (count(*) FILTER (row_count > 0) OVER (PARTITION BY year))::INT AS months_in_year
    FROM sized"""

DUPLICATE_KEYS = f"""
    SELECT gvkey, iid, excntry, year, month, count(*) AS row_count,
        count(DISTINCT {finite_or_null(RETURN_COL)}) AS distinct_returns,
        min({finite_or_null(RETURN_COL)}) AS min_return, max({finite_or_null(RETURN_COL)}) AS max_return
    FROM stock_panel WHERE {HAS_IDENTIFIERS} GROUP BY ALL HAVING count(*) > 1"""

DATE_ALIGNMENT_AUDIT = """
    SELECT year, month, count(*) AS row_count,
        count(*) FILTER (date != first_day) AS date_not_first,
        count(*) FILTER (ret_eom != last_day(first_day)) AS ret_eom_off,
        count(*) FILTER (char_date IS NULL OR char_eom IS NULL) AS char_missing,
        count(*) FILTER (char_eom < first_day - 1) AS char_stale,
        count(*) FILTER (char_date >= first_day OR char_eom >= first_day) AS look_ahead
    FROM (SELECT *, make_date(year, month, 1) AS first_day FROM stock_panel) GROUP BY ALL"""

SECURITY_HISTORY_GAPS = """
    SELECT id, min(month_key) AS first_month, max(month_key) AS last_month,
        count(*)::INT AS months_present, (max(t) - min(t) + 1 - count(*))::INT AS months_missing,
        count(DISTINCT t - place)::INT AS spells, coalesce(max(following - t - 1), 0) AS longest_gap
    FROM (SELECT *, row_number() OVER w AS place, lead(t) OVER w AS following
          FROM (SELECT DISTINCT id, year * 100 + month AS month_key, year * 12 + month AS t
                FROM stock_panel)
          WINDOW w AS (PARTITION BY id ORDER BY t))
    GROUP BY id"""

FACTOR_COVERAGE = f"""
    SELECT feature, year, count(*) AS row_count, count(*) - count(raw) AS null_count,
        count(*) FILTER (isnan(raw)) AS nan_count, count(*) FILTER (isinf(raw)) AS infinite_count,
        count(x) / count(*) AS coverage,
        (count(DISTINCT month) - count(DISTINCT month) FILTER (x IS NOT NULL))::INT AS empty_months
    FROM {cells("stock_panel", FACTORS, "year, month")} GROUP BY ALL"""

FACTOR_HISTOGRAMS = f"""
    WITH present AS (FROM {cells("stock_panel", FACTORS, "id")} WHERE x IS NOT NULL),
    bounds AS (
        SELECT feature, quantile_cont(x, 0.01) AS lo, quantile_cont(x, 0.99) AS hi
        FROM present GROUP BY ALL)
    SELECT feature,
        CASE WHEN hi = lo THEN if(x < lo, -1, 20)
            ELSE least(greatest(floor(20 * (x - lo) / (hi - lo) + 1e-9), -1), 20) END::INT AS bin,
        lo, hi, count(*) AS value_count
    FROM present JOIN bounds USING (feature) GROUP BY ALL"""

CLEANING_FUNNEL = f"""
    SELECT year, month, count(*) AS input_rows, count(*) FILTER (NOT known) AS no_identifier,
        count(*) FILTER (known AND {finite_or_null(RETURN_COL)} IS NULL) AS no_return,
        input_rows - no_identifier - no_return AS kept_rows,
        coalesce(sum(broken) FILTER (known), 0)::BIGINT AS nonfinite_cells
    FROM (SELECT *, {HAS_IDENTIFIERS} AS known,
              len([v FOR v IN [stock_ret, {comma_join(CORE_FACTORS)}] IF NOT isfinite(v)]) AS broken
          FROM stock_panel)
    GROUP BY year, month"""

CLIP_AUDIT = f"""
    WITH clipped AS (
        SELECT feature AS column_name, x, {winsorized("x", "feature, year, month")} AS w,
            CASE WHEN regexp_matches(feature, '{RETURN_COLUMN_PATTERN}') THEN 'winsorize_clip'
                WHEN regexp_matches(feature, '{RATIO_COLUMN_PATTERN}') THEN 'winsorize'
                ELSE 'none' END AS treatment
        FROM {cells(f"(FROM stock_panel WHERE {HAS_IDENTIFIERS})", (RETURN_COL, *FACTORS), "year, month")})
    SELECT column_name, treatment, count(x) AS value_count,
        count(*) FILTER (treatment != 'none' AND w - x > 1e-9) AS raised,
        count(*) FILTER (treatment != 'none' AND x - w > 1e-9) AS lowered,
        count(*) FILTER (treatment = 'winsorize_clip' AND abs(w - 1) > 2 + 1e-9) AS hard_clipped
    FROM clipped GROUP BY ALL"""

RESOLVE_FEATURES = rf"""
    WITH wanted AS (
        SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS column_name, min(line_no) AS line_no
        FROM requested_columns GROUP BY ALL HAVING column_name != ''),
    resolved AS (
        SELECT column_name, line_no, CASE
            WHEN column_name = 'stock_ret' THEN 'target'
            WHEN line_no IS NOT NULL AND column_name IN {CORE_FACTORS} AND column_name != 'prc'
                THEN 'feature'
            WHEN column_name IN {CORE_COLUMNS} THEN 'unused' ELSE 'missing' END AS status
        FROM wanted
        FULL JOIN (SELECT unnest({list(CORE_COLUMNS)}) AS column_name) USING (column_name))
    SELECT column_name, line_no IS NOT NULL AS requested, status,
        if(status = 'feature', rank() OVER (PARTITION BY status ORDER BY line_no), NULL)::INT
            AS position,
        finite_values
    FROM resolved LEFT JOIN (
        SELECT feature, count(x) AS finite_values
        FROM {cells("stock_panel", CORE_FACTORS, "id")} GROUP BY ALL)
    ON feature = column_name AND status = 'feature'"""
