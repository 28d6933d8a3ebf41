"""Convert chat logs to training texts using only DataFrame operations.

A service that logs every request stores a new snapshot of the conversation after each reply. Training on
these snapshots would repeat the early turns many times. A rolling hash identifies every prefix of every
conversation, and an anti-join drops conversations that are a prefix of a longer one. Deduplication only
shuffles hashes; the texts are shuffled once, for rendering.

Conversations are split into parts of consecutive turn numbers, so a very long one cannot overload a task.
"""

from typing import NamedTuple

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
    concat_ws,
    count,
    floor,
    greatest,
    lead,
    length,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fundatlas.functions.names import column
from fundatlas.workspace import materialize

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

_PART_KEYS = ["conv_id", "part"]
# Each prefix is identified by two independent 64-bit hashes.
_HASH_COLUMNS = ["hash_0", "hash_1"]


class ChatTemplate(NamedTuple):
    """Delimiters around the role and text of each turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash the conversation prefix ending at each turn. ``is_whole`` marks the full conversation.

    Each turn is hashed with its position, and a prefix hash is the XOR of its turn hashes. Carrying the
    rolling hash across parts therefore only requires each part's final XOR.
    """
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_hashes = (
        turns.select(*_PART_KEYS, "place")
        .distinct()
        .withColumn("step", row_number().over(running_window))
        .withColumns(
            {
                name: xxhash64(lit(name), "part", "step", "place.digest")
                for name in _HASH_COLUMNS
            }
        )
        .select(
            *_PART_KEYS,
            lead("step")
            .over(Window.partitionBy(*_PART_KEYS).orderBy("place"))
            .isNull()
            .alias("ends_part"),
            *(bit_xor(name).over(running_window).alias(name) for name in _HASH_COLUMNS),
        )
    )
    turn_hashes = materialize(turn_hashes, "turn-hashes")

    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_hashes = turn_hashes.filter("ends_part").select(
        *_PART_KEYS,
        lead("part").over(conv_window).isNull().alias("is_last_part"),
        *(
            bit_xor(name)
            .over(conv_window)
            .bitwiseXOR(col(name))
            .alias(f"before_{name}")
            for name in _HASH_COLUMNS
        ),
    )
    return turn_hashes.join(preceding_hashes, _PART_KEYS).selectExpr(
        *_PART_KEYS,
        "ends_part",
        "ends_part AND is_last_part AS is_whole",
        *(f"before_{name} ^ {name} AS {name}" for name in _HASH_COLUMNS),
    )


def _drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Return the part keys and ``n_copies`` of each distinct conversation that is not a prefix of a longer one."""
    prefixes = _compute_prefix_hashes(turns)
    proper_prefixes = prefixes.filter("NOT is_whole").select(*_HASH_COLUMNS).distinct()
    maximal_convs = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes, _HASH_COLUMNS, "anti")
    )
    return (
        prefixes.filter("ends_part")
        .select(*_PART_KEYS)
        .join(maximal_convs.drop(*_HASH_COLUMNS), "conv_id")
    )


def _render_turns(template: ChatTemplate) -> list[Column]:
    """Build the ``text`` and ``trained_spans`` columns from the ``turns`` array column."""

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn.role, lit(template.before_text))

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc.end + length(render_header(turn))
        end = start + length(turn.text) + len(template.after_text)
        appended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, appended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("end"), spans.alias("spans"))

    rendered_turns = transform(
        "turns",
        lambda turn: concat(render_header(turn), turn.text, lit(template.after_text)),
    )
    initial_acc = struct(lit(0), array()).cast(
        "struct<end: long, spans: array<struct<start: long, end: long>>>"
    )
    spans = aggregate("turns", initial_acc, add_span).spans
    return [array_join(rendered_turns, "").alias("text"), spans.alias("trained_spans")]


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation whose sequence of roles and texts is not a prefix of a longer conversation.

    Identical conversations are deduplicated to the one with the smallest id and counted in ``n_copies``. The
    result has ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text``, and ``trained_spans``:
    zero-based, end-exclusive code point offsets of the trained role's replies, including their closing
    delimiters. ``part`` is the turn number divided by ``turns_per_part``, so only very long conversations
    span multiple rows.

    Null roles become ``unknown`` and null texts become empty strings; texts are otherwise unchanged. Duplicate
    rows count once. Distinct turns that share a turn number are all kept and ordered by digest, and turns with
    a null number are placed at the end of part 0. Rows with a null conversation id are dropped. Other columns
    are ignored, and empty input returns no rows.
    """
    turn_number = column(turn).cast("long")
    turn_role = coalesce(column(role).cast("string"), lit(UNKNOWN_ROLE))
    turn_text = coalesce(column(text).cast("string"), lit(""))
    digest = unhex(md5(concat_ws(":", length(turn_role), turn_role, turn_text)))
    turns = log_df.filter(column(conv_id).isNotNull()).select(
        column(conv_id).alias("conv_id"),
        floor(greatest(turn_number, lit(0)) / turns_per_part).alias("part"),
        struct(
            turn_number.isNull().alias("lacks_number"),
            turn_number.alias("number"),
            digest.alias("digest"),
        ).alias("place"),
        turn_role.alias("role"),
        turn_text.alias("text"),
    )
    return (
        turns.join(_drop_prefix_conversations(turns), _PART_KEYS)
        .groupBy(*_PART_KEYS, "n_copies")
        .agg(sort_array(collect_set(struct("place", "role", "text"))).alias("turns"))
        .select(
            *_PART_KEYS,
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            *_render_turns(template),
        )
    )
