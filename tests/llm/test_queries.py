"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

import html
import re
import zlib
from pathlib import Path
from random import Random

import pandas as pd
import pytest

import corpus_pipeline
from factorloom.frames import create_small_df
from factorloom.llm import queries, queries_sql
from factorloom.llm.pieces import PieceTokenizer, decode_pieces
from tests.llm.support import prose, preserves_columns, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def table(small_data):
    return lambda name: pd.read_parquet(Path(small_data, f"{name}.parquet"))


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "embedding_duplicates"]
)
def test_queries_match_reference_sql(spark, small_data, name):
    expected = run_sql(getattr(queries_sql, name.upper()), small_data)
    assert_same_rows(getattr(queries, name)(spark, small_data), expected)


def test_sharding_preserves_every_text(spark, small_data, table):
    rows = (
        queries.shuffled_shards(spark, small_data)
        .toPandas()
        .merge(table("documents"), "outer")
    )
    assert rows.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in rows.text]
    assert rows["size"].tolist() == [len(text.encode()) + 8 for text in rows.text]
    shard_sizes = rows.shard.value_counts()
    assert (
        sorted(shard_sizes.index) == list(range(24))
        and shard_sizes.max() - shard_sizes.min() <= 1
    )


def test_resampling_matches_quality_labels(spark, small_data, table):
    rows = (
        queries.quality_resampling(spark, small_data).toPandas().merge(table("labels"))
    )
    assert rows.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.03
    )


def test_extracts_article_text_from_pages(spark, small_data, table):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    rows = (
        queries.page_texts(spark, small_data).toPandas().merge(table("pages"), "outer")
    )
    assert rows.text.tolist() == [extract_article(page) for page in rows.html]
    assert rows.n_chars.tolist() == [len(text) for text in rows.text]


def test_every_document_round_trips(spark, small_data, table):
    encoded_df = queries.piece_encoding(spark, small_data)
    assert encoded_df.where("round_trips AND n_tokens > 0").count() == len(
        table("documents")
    )


def test_mixture_matches_language_weights(spark, small_data, table):
    rows = (
        queries.soft_mixture(spark, small_data)
        .toPandas()
        .merge(table("documents"), "outer")
    )
    token_counts = (rows.rate * rows.n_tokens).groupby(rows.lang).sum()
    assert dict(token_counts / token_counts.sum()) == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.01
    )
    assert set(rows.copies) == {0, 1}


def test_chats_without_quotes_preserve_turn_order(spark, small_data, table):
    chats = queries.threaded_chats(spark, small_data)
    turns = table("conversations").groupby("conv_id").turn.agg(sorted)
    assert collect_sorted_tuples(chats, "conv_id", "turns") == list(turns.items())


def test_detects_toxicity_without_held_out_label_leakage(
    spark, small_data, table, tmp_path
):
    scores = queries.toxicity_scores(spark, small_data).toPandas()
    labelled = scores.merge(table("labels"))
    assert labelled.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in labelled.doc_id
    ]
    positive_rates = labelled[labelled.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8

    table("documents").to_parquet(tmp_path / "documents.parquet")
    flipped_labels = labelled.assign(
        toxic=(labelled.toxic != labelled.held_out).astype(int)
    )
    flipped_labels[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)


def test_pipeline_outputs_clean_deduplicated_documents_in_target_mix(
    spark, small_data, table
):
    encoded_df = corpus_pipeline.run(spark, small_data)
    rows = decode_pieces(encoded_df, PieceTokenizer.load()).drop("token_ids").toPandas()
    assert len(rows.merge(table("documents"))) == rows.text.nunique() == len(rows) > 200
    assert rows.merge(table("labels")).quality.mean() > 0.98
    token_counts = rows.text.str.split().str.len().groupby(rows.lang).sum()
    assert dict(token_counts / token_counts.sum()) == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.06
    )


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    create_small_df(
        spark, [(1, 1), (2, None)], "doc_id long, quality int"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    long_text = prose(Random(14), 100_000)
    texts = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (3, f"{long_text} ka"),
        (4, None),
        (5, ""),
        (None, "lo"),
    ]
    rows = [(*row, "en" if row[0] == 1 else None, None, None) for row in texts]
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    docs = input_df = with_conflicting_columns(
        create_small_df(spark, rows, ddl), "row_key", "kept", "rate", "count"
    )
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_df.dtypes
            and stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
        )
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        row_counts.append(docs.count())
    assert row_counts == [7, 4, 3, 3, 3] and preserves_columns(docs, input_df)
    assert collect_sorted_tuples(docs.where("n_tokens IS NULL"), "doc_id") == [(4,)]
