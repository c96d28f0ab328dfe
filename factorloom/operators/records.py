"""Parse numbered CSV lines into typed panel rows and report rejected lines.

Input rows are (`file_id`, `line_no`, `line`), where line 1 of each file is the header.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from factorloom.columns import CORE_COLUMNS, PANEL_SCHEMA, panel_schema
from factorloom.frames import create_small_df
from factorloom.functions.parsing import parse_as, parse_month, parse_year, value_class
from factorloom.functions.values import quoted, text

VALUE_CLASSES = ("empty", "date", "whole", "decimal", "other")

_COMMA_COUNT = "octet_length(line) - octet_length(replace(line, ','))"
# Matches a comma and the following field, which is either fully quoted or ends at the next comma.
_NEXT_FIELD = text(r',( *+"(?:[^"]++|"")*+" *+(?=,|\z)|[^,]*+)')
_QUOTED_FIELD = text(r'(?s)\A *"(.*)" *\z')


@dataclass(frozen=True)
class LineFormat:
    """Schema and dialect of a CSV line, with SQL expression builders for parsing it.

    In the `plain` format used by the panel feed, every comma is a delimiter and integers are
    unsigned. Otherwise, signed integers and quoted fields are allowed.
    """

    layout: StructType = field(default_factory=lambda: PANEL_SCHEMA)
    plain: bool = True

    def fields(self, min_fields: int | None = None) -> str:
        """Return SQL that splits the line into unquoted fields.

        If `min_fields` is set, only that many leading fields are guaranteed to be split.
        """
        split_sql = f"split(line, ',', {min_fields + 1 if min_fields else -1})"
        unquote_sql = f"""transform(regexp_extract_all(concat(',', line), {_NEXT_FIELD}),
            field -> replace(regexp_replace(field, {_QUOTED_FIELD}, '$1'), '""', '"'))"""
        return (
            split_sql
            if self.plain
            else f"""if(contains(line, '"'), {unquote_sql}, {split_sql})"""
        )

    def field_count(self) -> str:
        """Return SQL that counts the fields in the line."""
        return f"({_COMMA_COUNT} + 1)" if self.plain else f"size({self.fields()})"

    def early_field(self, col_name: str) -> str:
        """Return SQL that extracts one field, avoiding a full split of the line where possible."""
        position = self.layout.names.index(col_name)
        return f"trim(get({self.fields(position + 1)}, {position}))"

    def parse(self, col_name: str, field_sql: str) -> str:
        """Return SQL that parses a trimmed field as the data type of `col_name`."""
        return parse_as(
            field_sql, self.layout[col_name].dataType, signed=not self.plain
        )

    def is_header(self) -> str:
        """Return a SQL predicate that checks whether the first field is the first column's name."""
        return (
            f"{self.early_field(self.layout.names[0])} = {text(self.layout.names[0])}"
        )

    def rejection_reason(self) -> str:
        """Return SQL for the line's first validation error, or null if the line is valid."""
        return f"""CASE
            WHEN trim(line) = '' THEN 'blank'
            WHEN {self.field_count()} != {len(self.layout)} THEN 'field_count'
            WHEN {self.is_header()} THEN 'repeated_header'
            WHEN {self.parse("id", self.early_field("id"))} IS NULL THEN 'bad_id'
            WHEN {parse_year(self.early_field("year"))} IS NULL THEN 'bad_year'
            WHEN {parse_month(self.early_field("month"))} IS NULL THEN 'bad_month'
        END"""


PANEL_FEED_FORMAT = LineFormat()


def infer_format_from_header(
    lines: DataFrame, id_type: DataType = LongType()
) -> LineFormat:
    """Infer the line format from the CSV header; raise ValueError unless all files share it."""
    headers = lines.filter("line_no = 1").select("line").distinct().take(2)
    if len(headers) != 1:
        raise ValueError("Expected CSV files that all begin with the same header")
    (col_names,) = csv.reader(headers[0], skipinitialspace=True)
    return LineFormat(
        panel_schema((name.strip() for name in col_names), id_type), plain=False
    )


def parse_valid_records(
    lines: DataFrame,
    columns: Sequence[str] = CORE_COLUMNS,
    line_format: LineFormat = PANEL_FEED_FORMAT,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse valid lines into typed `columns`, keeping `passthrough_cols` unchanged.

    A valid line has the expected field count and a valid id, year and month. Any other field that
    fails to parse is set to null. Also supports streaming DataFrames.
    """

    def build_parse_sql(col_name: str) -> str:
        field_sql = f"trim(fields[{line_format.layout.names.index(col_name)}])"
        return f"{line_format.parse(col_name, field_sql)} AS {quoted(col_name)}"

    return (
        lines.filter(f"line_no > 1 AND {line_format.rejection_reason()} IS NULL")
        .selectExpr(f"{line_format.fields()} AS fields", *passthrough_cols)
        .selectExpr(*map(build_parse_sql, columns), *passthrough_cols)
    )


def get_rejected_lines(
    lines: DataFrame, line_format: LineFormat = PANEL_FEED_FORMAT
) -> DataFrame:
    """Return the raw lines `parse_valid_records` rejects, each with its first validation error."""
    return (
        lines.filter("line_no > 1")
        .selectExpr(
            "file_id",
            "line_no",
            f"{line_format.rejection_reason()} AS reason",
            f"{line_format.field_count()} AS field_count",
            "line",
        )
        .filter("reason IS NOT NULL")
    )


def profile_fields(
    lines: DataFrame, line_format: LineFormat = PANEL_FEED_FORMAT
) -> DataFrame:
    """Count values by class for each field position and infer the narrowest compatible type."""
    is_complete = f"{line_format.field_count()} = {len(line_format.layout)}"
    counts_df = (
        lines.filter(f"line_no > 1 AND {is_complete} AND NOT {line_format.is_header()}")
        .selectExpr(f"posexplode({line_format.fields()}) AS (slot, field)")
        .selectExpr("slot + 1 AS position", f"{value_class('trim(field)')} AS class")
        .groupBy("position")
        .agg(
            *(
                F.expr(f"count_if(class = '{name}') AS {name}_count")
                for name in VALUE_CLASSES
            )
        )
    )
    inferred_type_sql = """CASE
        WHEN other_count > 0 OR (date_count > 0) = (whole_count + decimal_count > 0) THEN 'string'
        WHEN date_count > 0 THEN 'date'
        WHEN decimal_count = 0 THEN 'bigint'
        ELSE 'double'
    END"""
    positions_df = create_small_df(
        lines.sparkSession,
        enumerate(line_format.layout.names, 1),
        "position int, column_name string",
    )
    return (
        positions_df.join(counts_df, "position", "left")
        .fillna(0)
        .withColumn("inferred_type", F.expr(inferred_type_sql))
    )
