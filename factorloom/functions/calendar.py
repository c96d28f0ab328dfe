"""Calendar month expressions: a readable key and an index that is continuous across years."""


def month_key(year: str = "year", month: str = "month") -> str:
    """Return the month as a yyyyMM integer."""
    return f"({year} * 100 + {month})"


def month_label(year: str = "year", month: str = "month") -> str:
    """Format the month as a yyyy-MM string."""
    return f"format_string('%04d-%02d', {year}, {month})"


def month_index(year: str = "year", month: str = "month") -> str:
    """Return months since January of year 0, so December and the next January differ by one."""
    return f"({year} * 12 + {month} - 1)"


def date_month_index(date: str) -> str:
    """Return the `month_index` of the month containing `date`."""
    return month_index(f"year({date})", f"month({date})")


def index_year(index: str) -> str:
    """Extract the year from a `month_index`."""
    return f"int(floor({index} / 12))"


def index_month(index: str) -> str:
    """Extract the month (1 to 12) from a `month_index`."""
    return f"(pmod({index}, 12) + 1)"


def month_start_before(date: str) -> str:
    """Return the latest month start strictly before `date`."""
    return f"trunc(date_sub({date}, 1), 'month')"
