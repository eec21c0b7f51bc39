"""Chat formatting for multi-party conversations. No Python runs on the executors.

Each conversation is rendered once per participant. That participant takes the assistant role and
their messages are the training targets; all other participants become named users.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillstar.operators.lookup import lookup
from tillstar.operators.ordering import with_row_number
from tillstar.runtime.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ["unnumbered", "turn", "speaker", "text"]


class ChatTemplate(NamedTuple):
    """Message delimiters, in rendering order. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_name: str = " name="
    before_content: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``text`` and a speaker column).

    Returns one row per ``conv_id``, ``part`` and ``perspective``, with ``messages`` (role, name,
    content and training flag), the rendered ``text`` and ``loss_spans``. Each span covers the
    content of one of the participant's messages plus its end-of-turn marker. Offsets are in code
    points and end-exclusive. They are computed from lengths, so markers inside message content do
    not affect them.

    Conversations longer than ``turns_per_part`` continue in parts 1, 2 and so on, each rendered for
    the participants with a new turn in it. Later parts start with all earlier system messages and
    the last quarter of the previous part as context, which is excluded from the loss. Each turn is
    new in exactly one part, and only system messages can make a row exceed ``turns_per_part``.

    Turns are ordered by turn number (nulls last), speaker and text; duplicate rows are preserved.
    Null text is treated as empty. The ``system`` speaker keeps its role and a null speaker becomes
    the user ``unknown``. Neither gets a perspective, so a part with no other speakers is rendered
    once, with a null perspective and no spans. Rows with a null ``conv_id`` form one conversation.
    Empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    normalized_turns = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    parts = _split_into_parts(normalized_turns, turns_per_part).groupBy(
        "conv_id", "part"
    )
    parts = parts.agg(
        sort_array(collect_list(struct(*_TURN_ORDER, "is_new"))).alias("turns")
    )
    speakers = F.filter("turns", lambda turn: turn["is_new"])["speaker"]
    participants = array_remove(array_compact(array_distinct(speakers)), SYSTEM)
    return (
        parts.withColumn("perspective", explode_outer(participants))
        .withColumn("messages", transform("turns", _to_message))
        .select(
            "conv_id",
            "part",
            "perspective",
            "messages",
            _render_messages(col("messages"), template).alias("text"),
            _loss_spans(col("messages"), template).alias("loss_spans"),
        )
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn once per ``part`` containing it, with ``is_new`` set in the first such part.

    Row numbers are computed only for long conversations, using evenly sized ranges.
    """
    long_convs = turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    long_convs = materialize(long_convs.toDF("conv_id", "n_turns"), "long-dialogues")
    first_part_cols = {"part": lit(0).cast("bigint"), "is_new": lit(True)}
    if long_convs.isEmpty():
        return turns.withColumns(first_part_cols)
    short_df, long_df = (
        lookup(turns, long_convs, ["conv_id"], how) for how in ("anti", "inner")
    )
    long_df = with_row_number(long_df, _TURN_ORDER, "position", by=["conv_id"])
    stride = max(3 * turns_per_part // 4, 1)

    def get_first_part(position_col: str) -> Column:
        return expr(
            f"greatest({position_col} - 1 - {turns_per_part - stride}, 0) div {stride}"
        )

    first_part = get_first_part("position")
    max_part = get_first_part("n_turns")
    last_part = least(expr(f"(position - 1) div {stride}"), max_part)
    last_part = when(col("speaker") == SYSTEM, max_part).otherwise(last_part)
    long_df = long_df.withColumn("part", explode(sequence(first_part, last_part)))
    long_df = long_df.withColumn("is_new", col("part") == first_part)
    return short_df.withColumns(first_part_cols).unionByName(
        long_df.drop("position", "n_turns")
    )


def _to_message(turn: Column) -> Column:
    is_assistant = coalesce(turn["speaker"] == col("perspective"), lit(False))
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    return struct(
        role.alias("role"),
        when(role == "user", coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER))).alias(
            "name"
        ),
        turn["text"].alias("content"),
        (is_assistant & turn["is_new"]).alias("trained"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    sender = concat_ws(template.before_name, message["role"], message["name"])
    return concat(lit(template.before_role), sender, lit(template.before_content))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        suffix = lit(template.end_of_turn + template.after_turn)
        return concat(_render_header(message, template), message["content"], suffix)

    return array_join(transform(messages, render_message), "")


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["offset"] + length(_render_header(message, template))
        end = start + length(message["content"]) + len(template.end_of_turn)
        span = struct(start.alias("start"), end.alias("end"))
        with_span = array_append(acc["spans"], span)
        spans = when(message["trained"], with_span).otherwise(acc["spans"])
        return make_state(end + len(template.after_turn), spans)

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(messages, initial_state, update_state)["spans"]
