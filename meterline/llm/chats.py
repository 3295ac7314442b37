"""Convert chat logs into training text.

A service that logs each request stores a longer snapshot of the conversation at every turn.
Training on all those snapshots would duplicate the early turns many times.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are split
into parts of ``turns_per_part`` turn numbers, so that no task has to hold an unbounded one in full.
A part can still be arbitrarily large if many sessions were logged under one id. Each part is
therefore hashed turn by turn and rendered in chunks, numbered by the ``sheet`` column.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lead,
    length,
    lit,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterline.llm.columns import text_or_empty
from meterline.llm.frames import hint_shuffle_join, materialize, stored

TURNS_PER_PART = 1024
MESSAGES_PER_CHUNK = 2048
_HASH_COLUMNS = ("high", "low")
_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


class ChatTemplate(NamedTuple):
    """Delimiters around a message's role and text, and the control tokens to escape in both."""

    before_role: str
    after_role: str
    after_text: str
    control_tokens: tuple[str, ...] = ()


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)
PLAIN = ChatTemplate("", ": ", "\n\n")


def find_maximal_conversations(
    chat_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for conversations that are not a prefix of a longer one.

    Identical conversations are deduplicated to the lowest id. Within a part, turns are compared by
    position rather than turn number. Messages with the same number form one turn, and duplicate
    rows count once. A null turn sorts first, a null role becomes ``unknown`` and null text is
    treated as empty. Rows with a null ``conv_id`` and all extra columns are dropped. An empty log
    returns no rows.
    """
    return _drop_prefix_conversations(
        _aggregate_turns(_normalize_messages(chat_log, turns_per_part))
    )


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
    messages_per_sheet: int = MESSAGES_PER_CHUNK,
) -> DataFrame:
    """Render the maximal conversations of a chat log as training text.

    Nulls and duplicates are handled as in :func:`find_maximal_conversations`.

    Returns ``conv_id``, ``part`` (0 for all but very long conversations), ``sheet``,
    ``n_messages``, ``n_copies``, ``text`` and ``loss_spans``: the zero-based ``start`` and ``end``
    character offsets of the text of each ``trained_role`` message, including its end marker.
    Messages are never truncated, and are ordered by role and then text within a turn. Control
    tokens inside a message are escaped with a zero-width space so that they cannot inject a turn.

    ``sheet`` is 0 unless a part has more than ``messages_per_sheet`` messages. Such a part is split
    into rows of about that many messages, in turn order, without dropping any.
    """
    chunk_keys = ["conv_id", "part", "sheet"]
    messages = _normalize_messages(chat_log, turns_per_part)
    turns = _aggregate_turns(messages)
    messages = _assign_chunks(messages, turns, messages_per_sheet)
    retained_chunks = materialize(
        messages.select(chunk_keys)
        .distinct()
        .join(_drop_prefix_conversations(turns), "conv_id")
    ).frame
    sorted_messages = sort_array(collect_set(struct("turn", "role", "text")))
    chunks = messages.groupBy(chunk_keys).agg(sorted_messages.alias("messages"))
    rendered_messages = transform(
        "messages", lambda message: _render_message(message, template, trained_role)
    )
    return (
        chunks.join(hint_shuffle_join(retained_chunks), chunk_keys)
        .withColumn("pieces", rendered_messages)
        .select(
            *chunk_keys,
            size("pieces").alias("n_messages"),
            "n_copies",
            concat_ws("", "pieces.text").alias("text"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def _normalize_messages(chat_log: DataFrame, turns_per_part: int) -> DataFrame:
    return chat_log.filter("conv_id IS NOT NULL").select(
        "conv_id",
        expr(f"greatest(turn, 0) DIV {turns_per_part:d}").alias("part"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )


@stored
def _aggregate_turns(messages: DataFrame) -> DataFrame:
    """Aggregate messages to one row per turn, with ``n_messages`` and the part's running hash.

    ``before`` counts the earlier messages in the part. The 128-bit hash is a cumulative XOR of turn
    hashes, each of which includes the turn's position.
    """
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    content_hashes = (
        xxhash64(lit(name), "role", lit(0), "text").alias(name)
        for name in _HASH_COLUMNS
    )
    running_hashes = {
        name: bit_xor(xxhash64(name, "part", "place")).over(turn_window)
        for name in _HASH_COLUMNS
    }
    return (
        messages.select("conv_id", "part", "turn", *content_hashes)
        .distinct()
        .groupBy("conv_id", "part", "turn")
        .agg(
            count("*").alias("n_messages"),
            *(bit_xor(name).alias(name) for name in _HASH_COLUMNS),
        )
        .withColumns(
            {
                "place": row_number().over(turn_window),
                "before": F.sum("n_messages").over(turn_window) - col("n_messages"),
                "ends_part": lead("n_messages").over(turn_window).isNull(),
            }
        )
        .withColumns(running_hashes)
    )


def _drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    prefixes = materialize(_compute_prefix_hashes(turns)).frame
    deduplicated = (
        prefixes.filter("is_whole")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*_HASH_COLUMNS).distinct()
    return deduplicated.join(proper_prefixes, list(_HASH_COLUMNS), "anti").select(
        "conv_id", "n_copies"
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash each conversation up to each turn, flagging the full conversation with ``is_whole``.

    Running hashes are computed per part, so each is XORed with the total of all earlier parts.
    """
    join_keys = ["conv_id", "part"]
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_hashes = turns.filter("ends_part").select(
        *join_keys,
        lead("part").over(part_window).isNull().alias("is_last_part"),
        *(
            bit_xor(name)
            .over(part_window)
            .bitwiseXOR(col(name))
            .alias(f"earlier_{name}")
            for name in _HASH_COLUMNS
        ),
    )
    return turns.join(preceding_hashes, join_keys).selectExpr(
        "conv_id",
        "ends_part AND is_last_part AS is_whole",
        *(f"{name} ^ earlier_{name} AS {name}" for name in _HASH_COLUMNS),
    )


def _assign_chunks(messages: DataFrame, turns: DataFrame, chunk_size: int) -> DataFrame:
    """Add each message's chunk number as ``sheet``. Turns that span chunks are split by hash."""
    overflow_turns = materialize(
        turns.filter(col("before") + col("n_messages") > chunk_size).selectExpr(
            "conv_id AS of_conv", "turn AS of_turn", "before", "n_messages"
        )
    )
    position_sql = "before + pmod(xxhash64(role, text), n_messages)"
    return messages.join(
        overflow_turns.as_lookup(),
        expr("conv_id = of_conv AND turn <=> of_turn"),
        "left",
    ).selectExpr(
        *messages.columns, f"coalesce(({position_sql}) DIV {chunk_size:d}, 0) AS sheet"
    )


def _render_message(
    message: Column, template: ChatTemplate, trained_role: str
) -> Column:
    def escape_control_tokens(text: Column) -> Column:
        for token in template.control_tokens:
            text = replace(
                text, lit(token), lit(token[0] + _ZERO_WIDTH_SPACE + token[1:])
            )
        return text

    role = escape_control_tokens(message.role)
    header = concat(lit(template.before_role), role, lit(template.after_role))
    return struct(
        concat(
            header, escape_control_tokens(message.text), lit(template.after_text)
        ).alias("text"),
        when(message.role == trained_role, length(header)).alias("loss_from"),
    )


def _compute_loss_spans(rendered_messages: Column) -> Column:
    def build_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc.position + message.loss_from
        end = acc.position + length(message.text)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return build_state(
            end, when(start.isNull(), acc.spans).otherwise(updated_spans)
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        rendered_messages, build_state(lit(0), empty_spans), update_state
    ).spans
