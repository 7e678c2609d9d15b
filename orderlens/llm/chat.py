"""Format chat logs as training text, deduplicating cumulative snapshots.

A service that logs every request stores a conversation again after each turn, under a new ID.
Training on all snapshots would overrepresent the early turns, so only the longest one is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from orderlens.llm.columns import text_or_empty
from orderlens.operators.joins import join_salted, join_materialized
from orderlens.operators.ranking import with_global_row_number
from orderlens.sources.scratch import materialize

_MESSAGE_COLUMNS = ["conv_id", "turn", "digest"]
_HASH_HALVES = ["low", "high"]
_HASH_SCHEMA = "struct<low:bigint,high:bigint>"
_SPANS_SCHEMA = "array<struct<role:string,start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each message. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"


def _build_hash128(build_half: Callable[[str], Column]) -> Column:
    """Build a 128-bit hash by calling ``build_half`` with the name of each 64-bit field."""
    return struct(*map(build_half, _HASH_HALVES)).cast(_HASH_SCHEMA)


def _digest(*values: Column) -> Column:
    return _build_hash128(lambda half: xxhash64(lit(half), *values))


def _xor_hashes(left: Column, right: Column) -> Column:
    return _build_hash128(lambda half: left[half].bitwiseXOR(right[half]))


def _empty_hash() -> Column:
    return _build_hash128(lambda _: lit(0))


def _prepare_messages(turns: DataFrame) -> DataFrame:
    normalized_df = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    return normalized_df.withColumn("digest", _digest(col("role"), col("text")))


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a zero-based ``part`` index to each message. Only long conversations are sorted."""
    message_counts = messages.groupBy("conv_id").count()
    long_ids = materialize(
        message_counts.filter(col("count") > turns_per_part).select("conv_id")
    )
    short_df, long_df = (
        join_materialized(messages, long_ids, "conv_id", ["turn", "digest"], how)
        for how in ("left_anti", "left_semi")
    )
    numbered_df = with_global_row_number(
        long_df.select(_MESSAGE_COLUMNS).distinct(), _MESSAGE_COLUMNS, "number"
    )
    offsets = numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    part_indices = join_salted(numbered_df, offsets, "conv_id", ["number"]).selectExpr(
        *_MESSAGE_COLUMNS, f"(number - first) div {turns_per_part} AS part"
    )
    split_df = long_df.dropDuplicates(_MESSAGE_COLUMNS).join(
        materialize(part_indices), _MESSAGE_COLUMNS
    )
    return short_df.withColumn("part", lit(0)).unionByName(split_df)


def _prefix_hashes(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each part's prefix hashes ``before`` every message and ``after`` the last one.

    A prefix hash is the XOR of per-message hashes of content and position in the conversation.
    Unlike a hash chain, this lets each part be hashed independently and combined afterwards.
    """

    def hash_message(message: Column, index: Column) -> Column:
        return _digest(col("part") * turns_per_part + index, message["digest"])

    def append_prefix_hash(acc: Column, message_hash: Column) -> Column:
        return array_append(acc, _xor_hashes(element_at(acc, -1), message_hash))

    message_hashes = transform(
        sort_array(collect_set(struct("turn", "digest"))), hash_message
    )
    hashes = aggregate(message_hashes, array(_empty_hash()), append_prefix_hash).alias(
        "hashes"
    )
    return (
        messages.groupBy("conv_id", "part")
        .agg(hashes)
        .withColumn("before", F.slice("hashes", 1, size("hashes") - 1))
        .select("conv_id", "part", "before", element_at("hashes", -1).alias("after"))
    )


def _proper_prefix_hashes(hashes: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the distinct hashes of all proper prefixes of the conversations."""
    window = Window.partitionBy("conv_id").orderBy("part")
    carry = _build_hash128(lambda half: bit_xor(f"after.{half}").over(window)).alias(
        "carry"
    )
    full_parts = hashes.filter(size("before") == turns_per_part)
    carry_df = full_parts.select("conv_id", "part", carry).withColumn(
        "part", col("part") + 1
    )
    first_parts = hashes.filter("part = 0").withColumn("carry", _empty_hash())
    later_parts = hashes.filter("part > 0").join(carry_df, ["conv_id", "part"])
    prefixes = transform(
        "before", lambda local_hash: _xor_hashes(local_hash, col("carry"))
    )
    return first_parts.unionByName(later_parts).select(inline(prefixes)).distinct()


def _filter_maximal_parts(hashes: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the parts of each distinct conversation that is not a proper prefix of another."""
    conversations = hashes.groupBy("conv_id").agg(
        *(bit_xor(f"after.{half}").alias(half) for half in _HASH_HALVES),
        F.sum(size("before")).alias("n_turns"),
    )
    deduped_df = conversations.groupBy(_HASH_HALVES).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("n_turns").alias("n_turns"),
        count("*").alias("n_copies"),
    )
    maximal_df = deduped_df.join(
        _proper_prefix_hashes(hashes, turns_per_part), _HASH_HALVES, "left_anti"
    )
    part = explode(expr(f"sequence(0L, (n_turns - 1) div {turns_per_part})"))
    return maximal_df.drop(*_HASH_HALVES).withColumn("part", part)


def _collect_part_messages(messages: DataFrame) -> DataFrame:
    """Collect each part's ``messages`` in order. Digests are recomputed to avoid shuffling them."""

    def with_sort_key(message: Column) -> Column:
        turn, role, text = (message[name] for name in ("turn", "role", "text"))
        return struct(turn, _digest(role, text), role.alias("role"), text.alias("text"))

    distinct_messages = collect_set(struct("turn", "role", "text"))
    sorted_messages = sort_array(transform(distinct_messages, with_sort_key))
    return messages.groupBy("conv_id", "part").agg(sorted_messages.alias("messages"))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def apply_template(message: Column) -> Column:
        return concat(
            lit(template.before_role),
            message["role"],
            lit(template.before_text),
            message["text"],
            lit(template.after_text),
        )

    return array_join(transform(messages, apply_template), "")


def _compute_spans(messages: Column, template: ChatTemplate) -> Column:
    delimiter_length = len(template.before_role) + len(template.before_text)

    def append_span(spans: Column, message: Column) -> Column:
        offset = try_element_at(spans, lit(-1))["end"] + len(template.after_text)
        start = coalesce(offset, lit(0)) + delimiter_length + length(message["role"])
        end = start + length(message["text"])
        span = struct(
            message["role"].alias("role"), start.alias("start"), end.alias("end")
        )
        return concat(spans, array(span))

    return aggregate(messages, array().cast(_SPANS_SCHEMA), append_span)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``turns`` that are not a prefix of a longer conversation.

    Conversations are compared by their roles and texts, ordered by ``turn``. Among duplicates, the
    lowest ``conv_id`` is kept and ``n_copies`` holds the count. ``text`` is the rendered output.
    ``spans`` holds each message's role and offsets (code points, end exclusive) for loss masking.

    Each conversation yields one row per ``part`` of up to ``turns_per_part`` messages, so no task
    has to hold a very long conversation in full; ``n_turns`` is the total across all parts. Texts
    are shuffled once, or twice for multi-part conversations.

    Duplicate rows count once. Distinct messages with the same turn number are all kept, ordered by
    hash. Null turn numbers sort last, null roles become ``unknown`` and null texts become empty.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input returns no
    rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    messages = _assign_parts(_prepare_messages(turns), turns_per_part)
    maximal_parts = _filter_maximal_parts(
        materialize(_prefix_hashes(messages, turns_per_part)), turns_per_part
    )
    parts = _collect_part_messages(messages)
    return parts.join(maximal_parts, ["conv_id", "part"]).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        _render_messages(col("messages"), template).alias("text"),
        _compute_spans(col("messages"), template).alias("spans"),
    )
