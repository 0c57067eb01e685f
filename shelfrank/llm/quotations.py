"""Reconstruct reply relationships between email or forum messages from quoted text.

All logic uses DataFrame expressions, so no Python runs on the executors. Messages are parsed map-side, so quotations
are shuffled only as hashes. Each regular thread is then shuffled to a single partition, where it is linked and ordered
without another shuffle. Skewed threads use joins and pointer jumping instead.
"""

from functools import reduce
from operator import or_
from string import digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_union,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    first,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    ltrim,
    md5,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from shelfrank import limits
from shelfrank.llm.reply_order import depth_first_order, order_small_forests
from shelfrank.operators.partitioning import (
    find_hot_keys,
    salted_join,
    get_shuffle_partitions,
)
from shelfrank.sources.scratch import materialize

# Characters that make up the prefix of a quoted line.
_QUOTE_PREFIX_CHARS = " \t>"

# Attribution lines that email clients add above a quotation: "Ann Lee wrote:", "On Monday, ann <a@b.example> wrote:"
# and "Am 3. Mai schrieb Ann:". A name is an email address, a single word, or up to four capitalized words.
_EMAIL_PATTERN = r"<[^<>@\s]+@[^<>\s]+>"
_NAME_PATTERN = (
    rf"(?:(?:[^\s:]+|(?:\p{{Lu}}[^\s:]* ){{1,3}}\p{{Lu}}[^\s:]*)(?: {_EMAIL_PATTERN})?)"
)
_DATE_PATTERN = r"(?:On|Am|Le|El) (?=[^\n]{0,20}(?:\d|day\b))[^\n]{1,60}?"
_WROTE_PATTERN = r"(?:wrote|writes|schrieb|a écrit|escribió)"
_ATTRIBUTION_PATTERN = (
    rf"(?dm)^(?=[^\n]{{0,300}}:[ \t]*$)[ \t>]*(?:(?:{_DATE_PATTERN} )?{_NAME_PATTERN} {_WROTE_PATTERN}|{_DATE_PATTERN} schrieb {_NAME_PATTERN})"
    r" ?:[ \t]*$(?=[ \t\n]{0,8}>)"
)

# Sentinel prepended to code lines that start with ">". Safe because carriage returns are normalized away first.
_CODE_LINE_MARKER = "\r"


class LinkedThreads(NamedTuple):
    """Linked messages, split into ``ordinary`` threads (each within one partition) and skewed ``huge`` ones, if any."""

    ordinary: DataFrame
    huge: DataFrame | None


def link_replies(messages: DataFrame, **options) -> DataFrame:
    """Return the output of ``link_threads`` as a single DataFrame. See that function for options and schema."""
    regular, skewed = link_threads(messages, **options)
    return regular if skewed is None else regular.unionByName(skewed)


def link_threads(
    messages: DataFrame,
    thread: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    task_messages: int = 200,
) -> LinkedThreads:
    """Infer each message's parent from the text it quotes and assign its position in reply order.

    A line's quote level is its number of leading ``>``. A message's passages are its lines and paragraphs, compared
    ignoring case, quote prefixes and whitespace differences, so trimmed or rewrapped quotations still match. A
    passage's source is the first message in the ``thread`` that contains it unquoted. A message's parent is the
    earlier message it quotes at the lowest level, with ties broken by most quoted text, then by recency. Code is not
    treated as quoted: lines inside triple-backtick fences, and ``>>>`` prompts in paragraphs with no other quotes.

    Returns ``thread``, ``conversation_id``, ``position`` and ``depth`` (depth-first, siblings sorted by ``order``),
    ``message_id``, ``reply_to``, ``order``, ``role``, and ``text`` with quotations and attribution lines removed.
    A message without a parent starts a new conversation. Ids are hashes of the four input columns.

    Duplicate rows are deduplicated. Null ``thread`` values form one thread, null ``order`` values sort last, and ties
    are broken by id. A null role stays null, and null text is treated as empty. Each text is parsed in a single task,
    regardless of length. Empty input returns no rows, and other columns are ignored. Threads with more than
    ``task_messages`` messages are distributed across tasks, which does not change the result.
    """
    selected = messages.select(
        thread, order, col(role).cast("string"), col(text).cast("string")
    )
    regular, skewed = _split_skewed_threads(
        selected.toDF("thread", "order", "role", "text"), task_messages
    )
    return LinkedThreads(
        _select_output_columns(_link_within_partitions(regular)),
        None if skewed is None else _select_output_columns(_link_with_joins(skewed)),
    )


def _split_skewed_threads(
    messages: DataFrame, task_messages: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular and skewed threads. Few hot keys use a filter, which unlike a join can be pushed down."""
    keyed = messages.withColumn("key", xxhash64("thread"))
    hot_keys = find_hot_keys(keyed, ["key"], task_messages)
    if hot_keys is None:
        return messages, None
    max_literals = limits.LITERAL_VALUES.of(messages)
    keys = [row.key for row in hot_keys.take(max_literals + 1)]
    if len(keys) > max_literals:
        return keyed.join(hot_keys, "key", "left_anti"), keyed.join(
            hot_keys, "key", "left_semi"
        )
    is_skewed = col("key").isin(keys)
    return keyed.filter(~is_skewed), keyed.filter(is_skewed)


def _select_output_columns(linked: DataFrame) -> DataFrame:
    return linked.select(
        "thread",
        F.hex("root").alias("conversation_id"),
        "position",
        "depth",
        F.hex("id").alias("message_id"),
        F.hex("parent").alias("reply_to"),
        "stamp.order",
        "content.role",
        "content.text",
    )


def _link_within_partitions(messages: DataFrame) -> DataFrame:
    """Link messages with a single shuffle. All later grouping keys include the thread, so the partitioning is reused.

    Duplicate rows share a ``stamp`` and scale all its candidate parents equally, so they collapse in parent selection.
    """
    parsed = _parse_messages(messages).repartition(
        get_shuffle_partitions(messages), "thread"
    )
    passages = parsed.select("*", posexplode_outer("passages").alias("nth", "passage"))
    passages = passages.selectExpr(
        "thread", "stamp", "passage.*", "if(nth > 0, null, content) as content"
    )
    source = F.min(when(col("level") == 0, col("stamp"))).over(
        Window.partitionBy("thread", "digest")
    )
    return order_small_forests(
        _choose_parents(passages.withColumn("source", source)), "thread"
    )


def _link_with_joins(messages: DataFrame) -> DataFrame:
    parsed = materialize(_parse_messages(messages.distinct()))
    passages = parsed.select("thread", "stamp", inline("passages")).withColumn(
        "passage", struct("thread", "digest")
    )
    sources = (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("stamp").alias("source"))
    )
    quoted = passages.filter("level > 0").withColumn(
        "content", lit(None).cast("string")
    )
    quoted = salted_join(
        quoted, sources, "passage", find_hot_keys(quoted, ["passage"]), deal_by="stamp"
    )
    links = materialize(
        _choose_parents(quoted.repartition("stamp"))
        .select("id", "stamp", "parent")
        .dropna()
    )
    nodes = parsed.select("thread", "stamp", "stamp.id", "content")
    return nodes.join(depth_first_order(nodes, links), "id").join(
        links.drop("stamp"), "id", "left"
    )


def _choose_parents(passages: DataFrame) -> DataFrame:
    """Choose each message's parent from its passages' ``source``. At most one passage per input row has ``content``."""
    content = first("content", ignorenulls=True).alias("content")
    sizes_by_source = passages.groupBy("thread", "stamp", "source", "level").agg(
        F.sum("size").alias("size"), content
    )
    candidate = when(
        expr("level > 0 and source < stamp"), struct(-col("level"), "size", "source")
    )
    with_parents = sizes_by_source.groupBy("thread", "stamp").agg(
        F.max(candidate)["source"]["id"].alias("parent"), content
    )
    return with_parents.withColumn("id", col("stamp.id"))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into ``stamp`` (a sort key that includes its id), ``passages`` and unquoted ``content``."""
    text = col("text")
    header = to_json(
        struct("thread", "order", "role", isnull(text).alias("lacks_text"))
    )
    message_id = unhex(md5(concat_ws("", header, text))).alias("id")
    normalized_text = replace(
        replace(coalesce(text, lit("")), lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    return (
        messages.withColumn(
            "stamp", struct(isnull("order").alias("lacks_order"), "order", message_id)
        )
        .withColumn("text", normalized_text)
        .withColumn(
            "written",
            split(
                regexp_replace(_mark_code_lines(text), _ATTRIBUTION_PATTERN, ""), "\n"
            ),
        )
        .withColumn("lines", transform("written", _parse_line))
        .withColumn(
            "content", struct("role", _strip_quotations(col("written")).alias("text"))
        )
        .select(
            "thread",
            "stamp",
            "content",
            _extract_passages(col("lines")).alias("passages"),
        )
    )


def _mark_code_lines(text: Column) -> Column:
    def add_markers(code: Column) -> Column:
        return regexp_replace(code, r"(?dm)^(?=[ \t]*>)", _CODE_LINE_MARKER)

    def mark_paragraph(paragraph: Column) -> Column:
        return when(
            paragraph.rlike(r"(?dm)^[ \t]*>(?!>>(?: |$))"), paragraph
        ).otherwise(add_markers(paragraph))

    def mark_block(block: Column, index: Column) -> Column:
        prose = array_join(transform(split(block, "\n\n"), mark_paragraph), "\n\n")
        return when(index % 2 == 1, add_markers(block)).otherwise(prose)

    blocks = split(concat(lit("\n"), text), "\n```")
    marked_text = substr(array_join(transform(blocks, mark_block), "\n```"), lit(2))
    return when(text.contains(">>>") | text.contains("```"), marked_text).otherwise(
        text
    )


def _parse_line(line: Column) -> Column:
    """Encode a line as its quote level and normalized text, separated by a space."""
    body = ltrim(line, lit(_QUOTE_PREFIX_CHARS))
    prefix = left(line, octet_length(line) - octet_length(body))
    level = octet_length(prefix) - octet_length(replace(prefix, lit(">")))
    normalized = _replace_if_contains(
        body, ("  ", "\t", "\f", "\v", _CODE_LINE_MARKER), r"\s{2,}|[\t\f\x0B]", " "
    )
    return concat(level.cast("string"), lit(" "), lower(trim(normalized)))


def _replace_if_contains(
    text: Column, substrings: tuple[str, ...], pattern: str, replacement: str
) -> Column:
    """Replace ``pattern``, whose matches must contain one of ``substrings``. The precheck avoids decoding most text."""
    may_match = reduce(or_, (text.contains(substring) for substring in substrings))
    return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(text)


def _quote_level(line: Column) -> Column:
    return substring_index(line, " ", 1)


def _words(line: Column) -> Column:
    return ltrim(ltrim(line, lit(digits)))


def _has_words(line: Column) -> Column:
    return (line != "") & ~line.endswith(" ")


def _extract_passages(lines: Column) -> Column:
    """Return the ``level``, ``digest`` and ``size`` of each distinct non-blank line and paragraph."""

    def format_continuation(line: Column, previous: Column) -> Column:
        is_continuation = (
            (_quote_level(line) == _quote_level(previous))
            & _has_words(line)
            & _has_words(previous)
        )
        return when(is_continuation, concat(lit(" "), _words(line))).otherwise(
            concat(lit("\n"), line)
        )

    def to_passage_struct(passage: Column) -> Column:
        level = _quote_level(passage).cast("int")
        words = _words(passage)
        return struct(
            level.alias("level"),
            xxhash64(words).alias("digest"),
            length(words).alias("size"),
        )

    paragraphs = split(
        array_join(zip_with(lines, array_prepend(lines, " "), format_continuation), ""),
        "\n",
    )
    return transform(
        F.filter(array_union(lines, paragraphs), _has_words), to_passage_struct
    )


def _strip_quotations(lines: Column) -> Column:
    """Return the text without quoted lines. A quotation in the middle of the text becomes one blank line."""
    unquoted_lines = transform(
        lines,
        lambda line: when(ltrim(line, lit(" \t")).startswith(">"), "").otherwise(line),
    )
    text = replace(array_join(unquoted_lines, "\n"), lit(_CODE_LINE_MARKER))
    return btrim(regexp_replace(text, r"\n\n\n+", "\n\n"), lit(" \t\n"))
