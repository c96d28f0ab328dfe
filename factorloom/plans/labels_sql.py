"""DuckDB reference SQL for the temporal joins."""

from factorloom.columns import FACTORS, RETURN_COL
from factorloom.plans.shared_sql import cells, finite_or_null, with_forward_label

_RATIOS_CTE = f"""
    WITH ratios AS (
        FROM {cells("stock_panel", FACTORS, "id, ret_eom, char_eom")}
        WHERE feature IN (SELECT trim(variable, ' ') FROM ratio_list))"""

NEXT_MONTH_RETURN = f"""
    SELECT id, gvkey, iid, excntry, year, month, {finite_or_null(RETURN_COL)} AS stock_ret,
        label AS stock_ret_t1
    FROM {with_forward_label("stock_panel")}"""

SHIFTED_RATIO_JOIN = f"""{_RATIOS_CTE}
    SELECT own.id, own.ret_eom, own.feature AS ratio, own.x AS own_value, other.x AS lead4
    FROM ratios own LEFT JOIN ratios other ON own.id = other.id AND own.feature = other.feature
        AND own.ret_eom = (other.char_eom + INTERVAL 4 MONTH)::DATE"""

FUTURE_RATIO_LABELS = f"""{_RATIOS_CTE}
    SELECT own.id, own.ret_eom, own.feature AS ratio, other.char_eom AS label_date, other.x AS lead4
    FROM ratios own LEFT JOIN ratios other ON own.id = other.id AND own.feature = other.feature
        AND last_day(own.ret_eom + INTERVAL 4 MONTH) = last_day(other.char_eom)"""

ATTACH_FIRM_LINKS = """
    SELECT id, date, p.gvkey, link_id, cik, firm_name
    FROM (SELECT id, date, gvkey, row_number() OVER () AS panel_row FROM stock_panel) p
    LEFT JOIN firm_links l ON p.gvkey = l.gvkey AND valid_from <= date
    QUALIFY row_number() OVER (PARTITION BY panel_row ORDER BY valid_from DESC, link_id DESC) = 1"""
