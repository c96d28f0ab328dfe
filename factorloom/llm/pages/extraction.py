"""Train the block classifier on labelled pages and use it to extract main text."""

from collections import Counter
from collections.abc import Iterator
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.pages.blocks import CONTENT, FURNITURE, Block, extract_text_blocks
from factorloom.llm.pages.crf import ChainCrf
from factorloom.llm.tables import bounded_sample, row_hash
from factorloom.llm.text import make_text_udf
from factorloom.sources.storage import checkpoint

# Training splits longer pages into chains of this many blocks. Extraction uses the whole page.
MAX_CHAIN_BLOCKS = 64
_CHAIN_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's features: ancestor tags, attribute keywords and shallow text features.

    Text features are crossed with the zone and page type, because a short line or a link carries
    a different signal inside a marked article than on a page with no semantic markup.
    """
    chars_by_container = Counter()
    chars_by_container_tag = Counter()
    for text, link_density, element in blocks:
        if not element.zones.endswith(FURNITURE):
            chars_by_container[element.container] += len(text) * (1 - link_density)
            chars_by_container_tag[element.container, element.block] += len(text) * (
                1 - link_density
            )
    total_chars = chars_by_container.total() or 1
    zones = {block.element.zones for block in blocks}
    page_type = "marked" if CONTENT in zones else "plain" if "" in zones else "wrapped"
    features = []
    for text, link_density, element in blocks:
        zone = f"{page_type} {element.zones}"
        same_tag_chars = chars_by_container_tag[element.container, element.block]
        features.append(
            [
                zone,
                f"last zone={element.zones[-1:]}",
                f"{zone} tag={element.block}",
                f"{zone} words={min(text.count(' ').bit_length(), 6)}",
                f"{zone} links={round(2 * link_density)}",
                f"{zone} sentence={text.endswith(_SENTENCE_ENDS)}",
                f"{zone} prose around={round(3 * chars_by_container[element.container] / total_chars)}",
                f"{zone} prose alike={round(3 * same_tag_chars / total_chars)}",
                *(f"ancestor={tag}" for tag in sorted(element.ancestors)),
                *(f"name={word}" for word in sorted(element.words)),
            ]
        )
    return features


def label_by_markup(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Derive labelled pages (`html`, `main_text`) from content markup, dropping unmarked pages."""

    def extract_marked_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            "\n".join(
                block.text
                for block in extract_text_blocks(html)
                if block.element.zones == CONTENT
            )
            for html in htmls.to_pylist()
        )

    main_text = make_text_udf(extract_marked_text, "string")(html_col).alias(
        "main_text"
    )
    return pages.select(F.col(html_col).alias("html"), main_text).filter(
        "main_text != ''"
    )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = []
        for page in batch.to_pylist():
            blocks = extract_text_blocks(page["html"])
            main_lines = {
                " ".join(line.split()) for line in page["main_text"].split("\n")
            }
            examples = zip(
                extract_block_features(blocks),
                (b.text in main_lines for b in blocks),
                strict=True,
            )
            for chain in batched(examples, MAX_CHAIN_BLOCKS):
                features, labels = zip(*chain, strict=True)
                chains.append({"features": features, "labels": labels})
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)


def fit_extractor(labelled_pages: DataFrame, max_chains: int = 2500) -> ChainCrf:
    """Train a CRF on pages with `html` and a `main_text` containing one line per content block.

    Pages are parsed on the executors, and the model is fitted on a uniform sample of at most
    `max_chains` chains of up to MAX_CHAIN_BLOCKS blocks. Rows with a null in either column are
    skipped. With no training examples, the model rejects every block.
    """
    pages = labelled_pages.select("html", "main_text").dropna()
    chains = pages.mapInArrow(
        _build_training_chains, "features array<array<string>>, labels array<boolean>"
    )
    chains = checkpoint(chains)
    sample = bounded_sample(chains, row_hash(chains), max_chains).toArrow()
    return ChainCrf.fit(*(column.combine_chunks() for column in sample.columns))


def main_text(html: str | None, model: ChainCrf) -> str:
    """Return the blocks classified as main content, one per line in document order."""
    blocks = extract_text_blocks(html)
    content_blocks = compress(blocks, model.viterbi(extract_block_features(blocks)))
    return "\n".join(block.text for block in content_blocks)


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with the main text extracted from each full page, without a shuffle.

    Scripts, styles, HTML comments and hidden elements are ignored, and `<br>` ends a block. Null or
    empty pages yield an empty string, malformed HTML is parsed on a best-effort basis, and blocks
    with tied scores are excluded. Rows are processed independently, so duplicate rows and empty
    DataFrames pass through. An existing `output_col` is overwritten; other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(output_col, make_text_udf(extract, "string")(html_col))
