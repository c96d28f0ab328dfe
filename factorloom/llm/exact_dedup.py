"""Exact deduplication by 128-bit content hash and byte comparison, using only SQL functions.

Rows are grouped by hash, then by text. The hash resolves almost every comparison, and the bytes
guard against hash collisions. Map-side partial aggregation removes duplicates before the shuffle,
so even a text that makes up a third of the table is shuffled only once per task.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.values import quoted
from factorloom.llm.tables import row_hash, unique_column_names
from factorloom.sources.storage import checkpoint

type Keep = Literal["smallest", "largest"]

# Maximum number of salted join keys per duplicate group.
NUM_SALTS = 4096


def _text_bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def _digest(text_col: str) -> Column:
    return F.unhex(F.md5(_text_bytes(text_col)))


def _keeps_smallest(keep: Keep) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"Keep either the smallest or the largest id, not {keep!r}")
    return keep == "smallest"


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `keep_id` (the id retained for the row's text), `group_size` and `kept` to every row.

    Full texts are compared without normalization, and null text equals the empty string. Null ids
    rank last. Duplicate rows are each counted and get the same `kept` flag, since it indicates
    whether the row's id equals `keep_id`. Empty input returns no rows. Input columns with the
    three output names are overwritten, and all others are preserved.
    """
    agg_func = F.min if _keeps_smallest(keep) else F.max
    temp_cols = unique_column_names(docs, "digest", "content", "salt", "keeper", "size")
    digest_col, content_col, salt_col, keep_id_col, size_col = temp_cols
    hashed_df = docs.withColumns(
        {
            digest_col: _digest(text_col),
            content_col: _text_bytes(text_col),
            salt_col: F.pmod(F.hash(id_col), F.lit(NUM_SALTS)),
        }
    )
    distinct_texts_df = hashed_df.groupBy(digest_col, content_col).agg(
        agg_func(id_col).alias(keep_id_col),
        F.count("*").alias(size_col),
        F.collect_set(salt_col).alias(salt_col),
    )
    groups_df = checkpoint(distinct_texts_df.drop(content_col))
    join_keys = [digest_col, salt_col]
    if groups_df.groupBy(digest_col).count().filter("count > 1").count():
        # Hash collision: add the text bytes to the join key so each row matches its own group.
        groups_df = distinct_texts_df
        join_keys = [digest_col, salt_col, content_col]
    duplicate_groups_df = groups_df.filter(F.col(size_col) > 1).withColumn(
        salt_col, F.explode(salt_col)
    )
    keep_id = F.coalesce(keep_id_col, id_col)
    return (
        hashed_df.join(duplicate_groups_df, join_keys, "left")
        .withColumns(
            {
                "keep_id": keep_id,
                "group_size": F.coalesce(size_col, F.lit(1)),
                "kept": keep_id.eqNullSafe(F.col(id_col)),
            }
        )
        .drop(*temp_cols)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, using a single shuffle.

    The retained row is one that `mark_exact_duplicates` flags as `kept`. Ties on id are broken by
    a hash of the other columns, so duplicate rows collapse to one. Empty input returns no rows.
    """
    doc_id, text = F.col(id_col), F.col(text_col)
    other_cols = [name for name in docs.columns if name != text_col]
    sort_keys = (doc_id, row_hash(docs, columns=other_cols), text.isNull())
    row = F.struct(
        text.isNull().alias("no_text"),
        F.struct(*map(quoted, other_cols)).alias("others"),
    )
    if _keeps_smallest(keep):
        retained_row = F.min_by(row, F.struct(doc_id.isNull(), *sort_keys))
    else:
        retained_row = F.max_by(row, F.struct(doc_id.isNotNull(), *sort_keys))
    return (
        docs.groupBy(
            _digest(text_col).alias("digest"), _text_bytes(text_col).alias("content")
        )
        .agg(retained_row.alias("row"))
        .select(
            "row.others.*",
            F.when(~F.col("row.no_text"), F.col("content").cast("string")).alias(
                text_col
            ),
        )
        .select(*map(quoted, docs.columns))
    )
