"""Conversations in reply order and without quotes, rebuilt from what their messages quote.

Quoted passages are parsed with their nesting level, normalised, hashed and joined to the message
that first wrote them. That gives each message its parent, and a depth-first walk of the resulting
tree gives the order. Everything is SQL functions, and no step gathers a whole conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.tables import (
    shuffle_cleanup_scope,
    materialize_join_side,
    repeat_until,
    row_hash,
    unique_column_names,
    prepare_for_skew_join,
)
from factorloom.operators.numbering import with_rank
from factorloom.sources.storage import checkpoint

_QUOTED_LINE = r"(?md)^[ \t]*+>"
_QUOTE_MARKS = r"(?md)^[ \t>]*+"
# Consecutive non-blank lines behind the same quote marks.
_PARAGRAPH = r"(?md)^([ \t>]*+)[^\s>].*+(?:\n\1[^\s>].*+)*+"
# Quoted lines, with a "... wrote:" line before them and the blank lines after them.
_QUOTATION = r"(?md)^(?:.*wrote:[ \t\r]*+\n(?:[ \t\r]*+\n)?+)?(?:[ \t]*+>.*+\n?)++(?:[ \t\r]*+\n)*+"
_SENTENCE_BREAK = r"(?<=[.!?])\s++"


def strip_quotes(text: Column) -> Column:
    """A message's own words. One that quotes nothing is left exactly as it is."""
    own = F.btrim(F.regexp_replace(text, _QUOTATION, ""), F.lit(" \t\r\n"))
    return F.when(text.rlike(_QUOTED_LINE), own).otherwise(text)


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Every line and sentence of each `message`: its quote `level`, `passage` hash and `length`.

    Sentences still match after a quote was wrapped anew, and lines where they are no sentences.
    Case, punctuation and spacing do not count.
    """
    paragraph = F.explode(F.regexp_extract_all("text", F.lit(_PARAGRAPH), 0)).alias(
        "paragraph"
    )
    marks = F.regexp_extract("paragraph", _QUOTE_MARKS, 0)
    level = F.regexp_count(marks, F.lit(">")).alias("level")
    body = F.regexp_replace("paragraph", _QUOTE_MARKS, "").alias("body")
    units = F.array_union(F.split("body", "\n"), F.split("body", _SENTENCE_BREAK))
    letters = F.regexp_replace(F.lower("unit"), r"[^\p{L}\p{M}\p{N}]++", "").alias(
        "letters"
    )
    return (
        messages.select("message", paragraph)
        .select("message", level, body)
        .select("message", "level", F.explode(units).alias("unit"))
        .select("message", "level", letters)
        .select(
            "message",
            "level",
            F.xxhash64("message.conversation", "letters").alias("passage"),
            F.length("letters").alias("length"),
        )
    )


def _infer_parents_from_quotes(messages: DataFrame) -> DataFrame:
    """The `parent` of each `message` for which a quotation shows one.

    Each quote level votes for the earlier message that wrote most of it, and a passage that many
    wrote counts for less. The outermost level names the quoting message's parent. Each deeper one
    names the parent of the level around it, which serves if that message quotes nothing itself.
    """
    quoting = messages.filter(F.col("text").rlike(_QUOTED_LINE))
    threads = materialize_join_side(quoting.select("message.conversation").distinct())
    originals = (
        _extract_passages(
            messages.join(
                threads, F.expr("message.conversation = conversation"), "semi"
            )
        )
        .filter("level = 0")
        .groupBy("passage")
        .agg(F.min("message").alias("parent"), F.count("*").alias("writers"))
    )
    levels = (
        _extract_passages(quoting)
        .filter("level > 0 and length > 0")
        .join(prepare_for_skew_join(originals), "passage")
        .filter("parent.conversation = message.conversation and parent < message")
        .groupBy("message", "level", "parent")
        .agg(F.expr("sum(1000L * length div writers)").alias("votes"))
        .groupBy("message", "level")
        .agg(F.max(F.struct("votes", "parent")).parent.alias("parent"))
    )
    around = F.lag("parent").over(Window.partitionBy("message").orderBy("level"))
    return (
        levels.withColumn("around", around)
        .selectExpr(
            "coalesce(around, message) as message", "around is null as is_own", "parent"
        )
        .filter("parent < message")
        .groupBy("message")
        .agg(F.max(F.struct("is_own", "parent")).parent.alias("parent"))
    )


def _build_reply_tree(messages: DataFrame) -> DataFrame:
    """Each `message` with its `index` in turn order, that of its `parent`, and `by_quote`.

    `first` and `size` give the run of indexes that its conversation takes.
    """
    numbered = with_rank(messages.select("message").distinct(), ["message"], "index")
    parents = _infer_parents_from_quotes(messages).join(
        numbered.toDF("parent", "quoted"), "parent"
    )
    numbered = numbered.select("*", "message.conversation")
    spans = numbered.groupBy("conversation").agg(
        F.min("index").alias("first"), F.count("*").alias("size")
    )
    parent = "coalesce(quoted, if(index > first, index - 1, null)) as parent"
    return checkpoint(
        numbered.join(prepare_for_skew_join(spans), "conversation")
        .join(parents.select("message", "quoted"), "message", "left")
        .selectExpr(
            "message",
            "index",
            "first",
            "size",
            parent,
            "quoted is not null as by_quote",
        )
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Each tree's walk as a linked list: message i is entered at stop 2i and left at 2i + 1."""
    replies = with_rank(tree.filter("parent is not null"), ["parent", "index"], "rank")
    siblings = replies.join(
        replies.selectExpr("parent", "rank - 1 as rank", "index as sibling"),
        ["parent", "rank"],
    )
    children = replies.groupBy("parent").agg(F.min("index")).toDF("index", "child")
    return (
        tree.join(children, "index", "left")
        .join(siblings.select("index", "sibling"), "index", "left")
        .selectExpr("""stack(2,
                2 * index, coalesce(2 * child, 2 * index + 1), 1L,
                2 * index + 1, coalesce(2 * sibling, 2 * parent + 1), 0L
            ) as (stop, next, entered)""")
    )


def _jump_pointers(tour: DataFrame) -> DataFrame:
    """Double the reach of every pointer, adding up the messages entered on the way."""
    onward = tour.toDF("next", "further", "more")
    moved = tour.join(onward, "next").selectExpr("stop", "further", "entered + more")
    return tour.filter("next is null").union(moved)


def _compute_preorder_positions(tree: DataFrame) -> DataFrame:
    """Each `message` with its depth-first `position`, that of its parent, and `by_quote`.

    The tour is ranked only where a tree branches; a chain is in order already.
    """
    branching = materialize_join_side(
        tree.filter("parent != index - 1").select("first").distinct()
    )
    tour = _build_euler_tour(
        tree.join(branching, "first", "semi").select("index", "parent")
    )
    ranked = repeat_until(
        tour, _jump_pointers, lambda tour: tour.filter("next is not null").isEmpty()
    )
    remaining = ranked.filter("stop % 2 = 0").selectExpr(
        "stop div 2 as index", "entered"
    )
    place = """struct(
        coalesce(size - entered, index - first) as position,
        coalesce(size - entered_from_parent, parent - first) as reply_to,
        by_quote
    )"""
    return (
        tree.join(remaining, "index", "left")
        .join(remaining.toDF("parent", "entered_from_parent"), "parent", "left")
        .selectExpr("message", place)
    )


def thread_messages(
    messages: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    text_col: str = "text",
) -> DataFrame:
    """Strip the quotes from each text, and add `position`, `reply_to` and `by_quote`.

    `position` counts from 0 in reply order: a message is followed by its replies, earlier turns
    first, each with its own replies. `reply_to` is the position of the parent, which a quotation
    shows (`by_quote`) or else is the turn before. Every line that starts with `>` is a quote, and
    one that matches no earlier message of its conversation is only removed. Of equally good
    originals the later one is taken.

    Null turns come last, a hash of the row orders equal turns, and null conversation ids are one
    conversation. Repeated rows are one message and share its position. Null and empty texts stay as
    they are, and an empty table gives no rows. Input columns with the three added names are
    replaced and all others are kept.
    """
    key, place = unique_column_names(messages, "message", "place")
    identity = F.struct(
        F.struct(F.col(conv_col).alias("id")).alias("conversation"),
        F.col(turn_col).isNull().alias("is_last"),
        F.col(turn_col).alias("turn"),
        row_hash(messages).alias("hash"),
    )
    texts = messages.select(identity.alias("message"), F.col(text_col).alias("text"))
    with shuffle_cleanup_scope(messages.sparkSession):
        places = materialize_join_side(
            _compute_preorder_positions(_build_reply_tree(texts)).toDF(key, place)
        )
    added = {name: F.col(place)[name] for name in ("position", "reply_to", "by_quote")}
    return (
        messages.withColumn(key, identity)
        .join(places, key)
        .withColumns({text_col: strip_quotes(F.col(text_col)), **added})
        .drop(key, place)
    )


def format_chats(
    threaded: DataFrame,
    messages_per_part: int = 128,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render the result of `thread_messages` as ChatML, one row for each `part` of a conversation.

    A long conversation goes on in further parts, so no row grows without bound. Beside the `chat`
    stand its `turns` in order, the position that each `replies_to`, and `n_quote_links`. Repeated
    rows appear once, a null role is written as `unknown`, and a null text as an empty one.
    """
    rendered = F.concat(
        F.lit("<|im_start|>"),
        F.coalesce(role_col, F.lit("unknown")),
        F.lit("\n"),
        F.coalesce(text_col, F.lit("")),
        F.lit("<|im_end|>\n"),
    )
    message = F.struct(
        "position",
        F.col(turn_col).alias("turn"),
        "reply_to",
        "by_quote",
        rendered.alias("chat"),
    )
    return (
        threaded.groupBy(
            conv_col, F.expr(f"position div {messages_per_part}").alias("part")
        )
        .agg(F.sort_array(F.collect_set(message)).alias("messages"))
        .select(
            conv_col,
            "part",
            F.col("messages.turn").alias("turns"),
            F.col("messages.reply_to").alias("replies_to"),
            F.size(F.array_remove("messages.by_quote", False)).alias("n_quote_links"),
            F.array_join("messages.chat", "").alias("chat"),
        )
    )
