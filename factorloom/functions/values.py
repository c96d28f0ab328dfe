"""SQL identifiers, literals and null handling. The library always uses null for missing values."""

from collections.abc import Iterable

# Window frame that covers the entire partition, even when the window is ordered.
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Build a double literal; a bare `0.01` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def explode_with_position(array_expr: str, name: str) -> str:
    """Explode a non-empty array into one row per element, with its position in `slot`.

    Plain `posexplode` would make Spark evaluate the array twice, first for an emptiness check.
    """
    return f"posexplode_outer({array_expr}) AS (slot, {name})"


def is_finite(value: str) -> str:
    """Build a predicate: true for finite numbers, false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return f"if({value} < {lower}, {lower}, if({value} > {upper}, {upper}, {value}))"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all `columns` are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def mean_if_complete(value: str) -> str:
    """Build an aggregate that returns the group mean, or null if any value is null."""
    return f"if(count({value}) = count(*), avg({value}), NULL)"


def has_variance(returns: str, window: str = "") -> str:
    """Build an aggregate that checks whether mean returns vary by more than rounding error."""
    return f"(max({returns}) {window} - min({returns}) {window} > 1e-14)"


def ordered_list(position: str, value: str) -> str:
    """Build an aggregate that collects a group's values, including nulls, ordered by `position`."""
    entry = f"named_struct('position', {position}, 'item', {value})"
    return f"sort_array(collect_list({entry})).item"
