"""Build chat training examples from reply trees, using only DataFrame expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from shelfrank.llm.quotations import link_threads
from shelfrank.llm.reply_order import ancestor_path
from shelfrank.operators.partitioning import find_hot_keys, salted_join
from shelfrank.sources.scratch import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# Matches the first character of a special token such as <|im_end|>. A backslash is inserted after it as an escape.
SPECIAL_TOKEN_PATTERN = r"<(?=\|\w+\|>)"

_PART_KEYS = ["thread", "conversation_id", "part"]


def build_chats(
    messages: DataFrame,
    part_messages: int = 64,
    template: str = CHAT_TEMPLATE,
    escape_pattern: str = SPECIAL_TOKEN_PATTERN,
    **link_kwargs,
) -> DataFrame:
    """Build the output of ``format_conversations`` from raw messages, passing ``link_kwargs`` to ``link_threads``.

    See those functions for the handling of nulls, ties, duplicate rows, long texts and empty input. A normal-sized
    thread is formatted in the task that linked it, so its texts are shuffled once and never materialized.
    """
    regular_threads, oversized_threads = link_threads(messages, **link_kwargs)
    parts = _collect_parts_locally(regular_threads, part_messages)
    if oversized_threads is not None:
        parts = parts.unionByName(
            _collect_parts_with_joins(oversized_threads, part_messages)
        )
    return _render_chats(parts, part_messages, template, escape_pattern)


def format_conversations(
    linked: DataFrame,
    part_messages: int = 64,
    template: str = CHAT_TEMPLATE,
    escape_pattern: str = SPECIAL_TOKEN_PATTERN,
) -> DataFrame:
    """Return one row per root-to-leaf path in each conversation produced by ``link_replies``.

    Each element of ``messages`` replies to the previous one. In ``chat``, consecutive messages with the same role are
    merged into one turn, rendered by ``template`` from the role ("unknown" if null) and the text. Special tokens in
    both are escaped so that a message cannot end its turn or inject another.

    A conversation with more than ``part_messages`` messages is split, in reply order, into parts numbered from 0. A
    path then ends at the part boundary and resumes in a later part, starting from the parent message. Every reply
    therefore follows its parent in some row, and row size stays bounded. Empty input yields no rows, and extra columns
    are ignored.
    """
    return _render_chats(
        _collect_parts_with_joins(linked, part_messages),
        part_messages,
        template,
        escape_pattern,
    )


def _assign_parts(linked: DataFrame, part_messages: int) -> DataFrame:
    message = struct(
        "position", "depth", "message_id", "reply_to", "order", "role", "text"
    ).alias("message")
    return linked.withColumn("part", expr(f"position div {part_messages:d}")).select(
        *_PART_KEYS, message
    )


def _collect_messages_desc() -> Column:
    return sort_array(collect_list("message"), asc=False).alias("all")


def _collect_parts_with_joins(linked: DataFrame, part_messages: int) -> DataFrame:
    """Collect each part's messages and their parents from earlier parts into ``all``, by descending position."""
    return (
        _add_ancestor_messages(materialize(_assign_parts(linked, part_messages)))
        .groupBy(*_PART_KEYS)
        .agg(_collect_messages_desc())
    )


def _collect_parts_locally(linked: DataFrame, part_messages: int) -> DataFrame:
    """Return the same result as ``_collect_parts_with_joins`` for conversations small enough to fit in one row."""

    def is_in_part(message: Column) -> Column:
        return (message.position - col("part") * part_messages).between(
            0, part_messages - 1
        )

    def is_in_part_or_parent(message: Column) -> Column:
        return is_in_part(message) | array_contains("answered", message.message_id)

    conversations = _assign_parts(linked, part_messages).groupBy(
        "thread", "conversation_id"
    )
    parts = conversations.agg(
        _collect_messages_desc(), collect_set("part").alias("part")
    ).withColumn("part", explode("part"))
    # Use a generator (explode) because Spark would re-evaluate a plain column expression for every message.
    parts = parts.withColumn(
        "answered", explode(array(array_compact(F.filter("all", is_in_part).reply_to)))
    )
    return parts.select(*_PART_KEYS, F.filter("all", is_in_part_or_parent).alias("all"))


def _render_chats(
    parts: DataFrame, part_messages: int, template: str, escape_pattern: str
) -> DataFrame:
    def is_leaf(message: Column) -> Column:
        return (message.position >= col("part") * part_messages) & ~array_contains(
            "answered", message.message_id
        )

    def build_path(leaf: Column) -> Column:
        return ancestor_path(col("all"), leaf.message_id, "message_id", "reply_to")

    def render_turn(turn: Column) -> Column:
        role = translate(turn.role, "\r\n", "  ")
        escaped_fields = (
            regexp_replace(field, escape_pattern, r"$0\\")
            for field in (role, turn.text)
        )
        return format_string(template, *escaped_fields)

    parts = parts.withColumn("answered", array_compact("all.reply_to"))
    paths = parts.select(
        *_PART_KEYS,
        explode(transform(F.filter("all", is_leaf), build_path)).alias("messages"),
    )
    chat = array_join(transform(_merge_turns(col("messages")), render_turn), "")
    return paths.select(
        *_PART_KEYS,
        size("messages").cast("bigint").alias("n_messages"),
        "messages",
        chat.alias("chat"),
    )


def _add_ancestor_messages(messages: DataFrame) -> DataFrame:
    """Copy into each part the messages from earlier parts that it replies to."""
    parent_refs = (
        messages.filter("part > 0")
        .selectExpr("part as later_part", "message.reply_to as id")
        .distinct()
    )
    if messages.filter("part > 0").isEmpty():
        return messages
    keyed_messages = messages.withColumn("id", col("message.message_id"))
    parents = salted_join(
        parent_refs,
        keyed_messages,
        "id",
        find_hot_keys(parent_refs, ["id"]),
        deal_by="later_part",
    )
    return messages.union(
        parents.filter("part < later_part")
        .withColumn("part", col("later_part"))
        .select(*messages.columns)
    )


def _merge_turns(messages: Column) -> Column:
    """Merge consecutive messages with the same role into turns with ``role`` and ``text`` fields."""

    def append_message(turns: Column, message: Column) -> Column:
        role = coalesce(message.role, lit("unknown"))
        last_turn = try_element_at(turns, lit(-1))
        is_same_role = coalesce(last_turn.role == message.role, lit(False))
        text = concat_ws("\n\n", when(is_same_role, last_turn.text), message.text)
        previous_turns = F.slice(turns, 1, size(turns) - is_same_role.cast("int"))
        return concat(
            previous_turns, array(struct(role.alias("role"), text.alias("text")))
        )

    return aggregate(
        messages,
        array().cast("array<struct<role: string, text: string>>"),
        append_message,
    )
