"""Tests for quote-based message threading. All messages are synthetic."""

from random import Random

from factorloom.frames import create_small_df
from factorloom.llm.quotations import format_chats, thread_messages
from tests.llm.support import prose, preserves_columns, with_conflicting_columns
from tests.support import collect_sorted_tuples

DDL = "conv_id long, turn long, role string, text string"


def test_links_and_strips_quotes_at_every_nesting_level(spark):
    texts = [
        "Shall we meet on Friday? I can bring the maps.\nThanks.",
        "Thanks.\nThe hall is booked that day.",
        "Any day suits me.",
        "On Monday, Kim wrote:\r\n> i can bring\r\n> the MAPS\r\n\r\nPlease do.",
        "> > Shall we meet on Friday?\n> Any day suits me.\n\nMe too.\n> Never written.\nBye.",
        " > Thanks.\n > The hall is booked that day.\nThen Saturday, if 3 > 2.",
        "> Said in another conversation.\n> Written only later.",
        "Written only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 0, "user", "Said in another conversation."))
    threaded_df = thread_messages(create_small_df(spark, rows, DDL)).filter(
        "conv_id = 1"
    )
    assert collect_sorted_tuples(
        threaded_df, "position", "turn", "reply_to", "by_quote", "text"
    ) == [
        (0, 0, None, False, texts[0]),
        (1, 1, 0, False, texts[1]),
        (2, 5, 1, True, "Then Saturday, if 3 > 2."),
        (3, 6, 2, False, ""),
        (4, 7, 3, False, texts[7]),
        (5, 2, 0, True, texts[2]),
        (6, 4, 5, True, "Me too.\nBye."),
        (7, 3, 0, True, "Please do."),
    ]


def test_random_reply_trees_are_traversed_depth_first(spark):
    rng, rows, expected = Random(6), [], []
    for conv_id, size in enumerate([150, 30, 2, 1]):
        bodies = [f"{prose(rng, 8)}." for _ in range(size)]
        parents = [
            None,
            *(rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, size)),
        ]
        for turn, parent in enumerate(parents):
            quote = "" if parent is None else f"> {bodies[parent]}\n"
            rows.append((conv_id, turn, "user", quote + bodies[turn]))
        stack = [0]
        for position in range(size):
            turn = stack.pop()
            expected.append((conv_id, position, turn, bodies[turn]))
            stack += [
                reply for reply in reversed(range(size)) if parents[reply] == turn
            ]
    rng.shuffle(rows)
    threaded_df = thread_messages(create_small_df(spark, rows, DDL))
    assert (
        collect_sorted_tuples(threaded_df, "conv_id", "position", "turn", "text")
        == expected
    )
    parts = (
        format_chats(threaded_df, 64).filter("conv_id = 0").orderBy("part").collect()
    )
    assert [len(part.turns) for part in parts] == [64, 64, 22]
    assert [turn for part in parts for turn in part.turns] == [
        row[2] for row in expected[:150]
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    many_lines = [f"Line {number} of many" for number in range(30_000)]
    rows = [
        *[
            (None, 5, None, None),
            (None, None, "user", " last "),
            (None, 1, "system", ""),
        ],
        *[(1, 0, "user", "copy"), (1, 0, "user", "copy"), (1, 0, "user", "tie")],
        *[(2, 0, "user", "\n".join(many_lines)), (2, 1, "user", "x" * 1_000_000)],
        (
            2,
            2,
            "user",
            "".join(f"> {line}\n" for line in many_lines)
            + ">" * 50_000
            + " deep\nRead.",
        ),
    ]
    input_df = with_conflicting_columns(
        create_small_df(spark, rows, DDL), "message", "place", "position", "index"
    )
    threaded_df = thread_messages(input_df)
    assert threaded_df.count() == len(rows) and preserves_columns(
        threaded_df, input_df, "position"
    )
    null_id_chat, tied_chat, long_chat = (
        format_chats(threaded_df).orderBy("conv_id").collect()
    )
    assert null_id_chat.chat == (
        "<|im_start|>system\n<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>user\n last <|im_end|>\n"
    )
    assert (tied_chat.turns, tied_chat.replies_to) == ([0, 0], [None, 0])
    assert (long_chat.replies_to, long_chat.n_quote_links) == ([None, 0, 0], 1)
    assert long_chat.chat.endswith("user\nRead.<|im_end|>\n")
    assert format_chats(thread_messages(input_df.limit(0))).count() == 0
