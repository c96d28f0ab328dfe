"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read
back, so an executor failure recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.exact_dedup import drop_exact_duplicates
from factorloom.llm.mixing import apply_mixture
from factorloom.llm.near_dedup import drop_near_duplicates
from factorloom.llm.pieces import PieceTokenizer, encode_pieces
from factorloom.llm.quality import filter_resampled, resample_by_importance
from factorloom.llm.queries import plan_language_mixture
from factorloom.sources.storage import new_run_dir
from factorloom.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, with highly rated documents as the target."""
    return filter_resampled(
        docs, resample_by_importance(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster at 80% five-word shingle similarity, plus blank texts."""
    return drop_near_duplicates(docs)


def downsample_to_language_targets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented languages to the target token shares, without upsampling."""
    return apply_mixture(docs, plan_language_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, both null when the text is null."""
    encoded_df = encode_pieces(docs, PieceTokenizer.load())
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids")).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("mix_sources", downsample_to_language_targets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing to the shared work directory."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
