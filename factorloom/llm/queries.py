"""Predefined corpus queries over a directory of `<table>.parquet` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.embedding_dedup import CollisionSearch, find_similar_vectors
from factorloom.llm.exact_dedup import mark_exact_duplicates
from factorloom.llm.mixing import DomainClassifier, plan_mixture
from factorloom.llm.near_dedup import Similarity, find_near_duplicates
from factorloom.llm.pages import (
    extract_main_text,
    fit_extractor,
    in_other_layouts,
    label_by_markup,
)
from factorloom.llm.pieces import PieceTokenizer, encode_pieces
from factorloom.llm.quality import resample_by_importance
from factorloom.llm.quotations import format_chats, thread_messages
from factorloom.llm.sharding import shuffle_into_shards
from factorloom.llm.tables import bounded_sample
from factorloom.llm.toxicity import fit_toxicity, score_toxicity
from factorloom.sources.storage import checkpoint
from factorloom.sources.tables import read_table

SHARDS = 24
ID_BYTES = 8
TRAINING_PAGES, TRAINING_TASKS = 500, 6
FOLDS = 5
# Each language's share of the tokens in the training mixture.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 row-balanced shards.

    Size and checksum are computed from the text after the shuffle.
    """
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against high-quality documents and flag the sampled rows."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_importance(docs, labels).drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest ID in each group as kept."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    marked = mark_exact_duplicates(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page.

    The model is trained on a sample of pages labelled from their markup, augmented with the same
    text rendered in other layouts.
    """
    pages = read_table(spark, data_dir, "pages")
    sample = bounded_sample(pages.select("page_id", "html"), "page_id", TRAINING_PAGES)
    sample = checkpoint(sample.repartition(TRAINING_TASKS))
    model = fit_extractor(label_by_markup(sample).unionByName(in_other_layouts(sample)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.9."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_similar_vectors(embeddings, CollisionSearch(threshold=0.9))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 over two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, Similarity(words=2, percent=80))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that its token IDs decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, PieceTokenizer.load(), verify=True)
    n_tokens = F.array_size("token_ids").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trips")


def plan_language_mixture(docs: DataFrame) -> DataFrame:
    """Plan the largest mixture that matches LANGUAGE_WEIGHTS without repeating a document.

    The classifier is trained on rows with a `lang` label, then scores every row from text alone.
    """
    classifier = DomainClassifier.fit(docs, "lang", list(LANGUAGE_WEIGHTS))
    return plan_mixture(docs, classifier, LANGUAGE_WEIGHTS)


def soft_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior, sampling rate and copy count in the mixture."""
    return plan_language_mixture(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a chat transcript in reply order, with quoted text removed."""
    return format_chats(thread_messages(read_table(spark, data_dir, "conversations")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
