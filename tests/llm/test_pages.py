"""Tests for main-text extraction. All pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.frames import create_small_df
from factorloom.llm.pages import (
    extract_main_text,
    fit_extractor,
    in_other_layouts,
    label_by_markup,
)
from factorloom.llm.pages.blocks import extract_text_blocks
from factorloom.llm.pages.crf import ChainCrf, forward_backward
from factorloom.llm.pages.extraction import main_text
from tests.llm.support import prose, preserves_columns, with_conflicting_columns

MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/shop>Shop</a></ul>"

# Layouts held out from training. {0} to {3} are the main text, {4} a notice and {5} unrelated text.
UNSEEN_LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article><h1>{0}</h1><p>{1}<div class='ad-slot'>{4}"
    "</div><p>{2}</p><aside><p>{5}</aside><p>{3}</p><section id=comments><h3>2 replies</h3>"
    "<article><p>{5}</article><p>{5}</section></article></main><footer>{4}</footer>",
    "<div class=cookieBanner><p>{4}<button>OK</button></div><div id=top>{menu}</div>"
    "<div class=wrap><div class='post-body'><h2>{0}</h2><div>{1}</div><blockquote>{2}</blockquote>"
    "<ul><li>{3}</ul></div><div class=sidebar><p>{5}</div></div><form><p>{4}<input></form>",
    "<div>{menu}</div><div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div><div>{menu}</div>"
    "<div>{4}</div>",
    "<body class=has-sidebar><form><nav>{menu}</nav><div id=story><h1>{0}</h1><p>{1}<p>{2}<p>{3}"
    "</div><div class=foot>{4}</div></form>",
    "<article><header><h1>{0}</h1><p>{4}</header><p>{1}<br>{2}<p>{3}<footer>{menu}</footer>",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    template = (
        f"<nav>{MENU}</nav>"
        + "<article><h1>{}</h1><p>{}<p>{}</article><footer>{}</footer>"
    )
    rows = [
        (template.format(*(prose(rng, n) for n in (5, 60, 30, 8))),) for _ in range(20)
    ]
    pages = create_small_df(
        spark, [*rows, (None,), ("",), ("no marks",)], "html string"
    )
    return fit_extractor(label_by_markup(pages).unionByName(in_other_layouts(pages)))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d&amp;e&nbsp;&#233;&lt;p&gt;<p>f", ["a bc d&e é<p>", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c<br>d</div></span></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>a<p>b<i style='display: none'>c</i><select><option>d</select>",
            ["b"],
        ),
        ("<![odd[ a ]]>b &#" + "9" * 5000 + ";", ["b �"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "nested", "hidden", "broken", "deep"],
)
def test_splits_pages_into_leaf_blocks(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from([*"<>[-&#;'= ", *"</ <! p li td tr h1 a svg script x".split()])
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_text_blocks("".join(fragments))
    )


def test_crf_inference_matches_brute_force_enumeration():
    rng = np.random.default_rng(3)
    scores = 2 * rng.normal(size=10)
    transitions = rng.normal(size=(2, 2))
    log_partition, marginals, expected_counts = forward_backward(
        scores, np.array([0, 6, 7, 10]), transitions
    )
    crf = ChainCrf(
        {str(position): score for position, score in enumerate(scores.tolist())},
        transitions,
    )
    for chain in (range(0, 6), range(6, 7), range(7, 10)):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(paths @ scores[chain] + transitions[label_pairs].sum(axis=1))
        np.testing.assert_allclose(marginals[chain], weights @ paths / weights.sum())
        assert (
            crf.viterbi([[str(position)] for position in chain])
            == paths[weights.argmax()].tolist()
        )
        np.subtract.at(expected_counts, label_pairs, weights[:, None] / weights.sum())
        log_partition -= np.log(weights.sum())
    np.testing.assert_allclose([log_partition, *expected_counts.ravel()], 0, atol=1e-9)


@pytest.mark.parametrize(
    "layout", UNSEEN_LAYOUTS, ids="semantic named bare form header".split()
)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    rng, num_correct = Random(10), 0
    for _ in range(50):
        sizes = 6, rng.randint(30, 90), rng.randint(1, 40), 25, 9, 70
        texts = [prose(rng, size) for size in sizes]
        num_correct += main_text(layout.format(*texts, menu=MENU), model) == "\n".join(
            texts[:4]
        )
    assert num_correct >= 48


@pytest.mark.parametrize(
    "html", ["Hello there", "<p>Hello<p>there.", "<h1>Hello</h1><div>there"]
)
def test_short_text_only_pages_are_kept_in_full(model, html):
    assert main_text(html, model) == "\n".join(
        block.text for block in extract_text_blocks(html)
    )


def test_training_labels_override_markup(spark):
    rng = Random(11)
    texts = [(prose(rng, 20), prose(rng, 20)) for _ in range(30)]
    rows = [
        (f"<article>{boilerplate}</article><aside>{content}</aside>", content)
        for boilerplate, content in texts
    ]
    extractor = fit_extractor(
        create_small_df(spark, rows[1:], "html string, main_text string")
    )
    assert main_text(rows[0][0], extractor) == rows[0][1]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    lines = [f"Paragraph {number}." for number in range(20_000)]
    long_html = "<article><p>" + "<p>".join(lines)
    html_pages = [
        None,
        "",
        "<nav>x</nav>",
        "<main>copy</main>",
        "<main>copy</main>",
        long_html,
    ]
    input_df = with_conflicting_columns(
        create_small_df(spark, zip(html_pages), "html string"),
        "text",
        "main_text",
        "seed",
    )
    extracted_df = extract_main_text(input_df, model)
    texts = [row.text for row in extracted_df.collect()]
    assert texts == ["", "", "", "copy", "copy", "\n".join(lines)]
    assert preserves_columns(extracted_df, input_df, "text")
    empty_df = input_df.limit(0)
    untrained_model = fit_extractor(
        label_by_markup(empty_df).unionByName(in_other_layouts(empty_df))
    )
    assert extract_main_text(empty_df, untrained_model).count() == 0
    assert main_text(html_pages[3], untrained_model) == ""
