"""Format conversations as training windows under a token budget, using only Spark SQL.

Prefix sums of token counts split a conversation into spans of whole turns. Each span becomes a
window that starts with the conversation's system turn and some recent history. An assistant turn
is a training target only in its own window; it is masked when repeated as history.

Texts are shuffled once, and no row collects more than one window's turns. A conversation that would
overload a task goes through the same steps in blocks of turns, with the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.documents import text_or_empty
from loadwright.operators.running import (
    Ordering,
    running_max,
    running_sum,
    with_previous_row,
)
from loadwright.operators.skew import build_hot_key_condition
from loadwright.session import get_shuffle_partitions
from loadwright.workspace import Steps

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Applied in this order and undone in reverse. Escapes all special tokens and keeps roles on one line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
TURNS_PER_BLOCK = 1 << 14
# Spark samples range partitioning keys, so limit them to this many leading characters of a turn.
_OPENING = 128
_BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class TokenBudget:
    """Limits on a window's total tokens, and on the tokens and turns of history it may repeat."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "history must not be negative, and must leave room for new turns"
            )


def estimated_tokens(rendered: Column) -> Column:
    """Estimate the token count from the byte length, using the usual heuristic for BPE."""
    return F.ceil(F.octet_length(rendered) / _BYTES_PER_TOKEN)


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Convert `(conv_id, turn, role, text)` rows into one row per training window.

    A window has `conv_id`, `first_turn` (the 1-based position of its first new turn), `text`,
    `n_tokens`, `n_repeated` (the number of leading turns repeated from earlier windows) and
    `loss_spans` (end-exclusive code point ranges of its new assistant texts). `count_tokens`
    measures a rendered turn. Turns are never split: one that does not fit alongside the system
    turn gets a window without history, flagged `over_budget`.

    The system turn is the first turn, if its role is `system`. Null roles and texts are treated as
    empty, and rows with a null `conv_id` form one conversation. Unnumbered turns sort last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Other columns are
    ignored.
    """
    turns = _render_turns(turns, count_tokens)
    is_hot_key = build_hot_key_condition(turns, ["conv_id"])
    if is_hot_key is False:
        return _build_windows(_build_spans(turns, budget), budget)
    with Steps(turns.sparkSession) as steps:
        hot_key_spans = steps.lasting(
            _build_spans(turns.filter(is_hot_key), budget, steps)
        )
    return _build_windows(
        _build_spans(turns.filter(~is_hot_key), budget).unionByName(hot_key_spans),
        budget,
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of unescaped `(role, text)` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        return F.struct(
            role.alias("role"), _unescape(parts[1], _TEXT_ESCAPES).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def targets(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each of a window's loss spans."""

    def extract_target(span: Column) -> Column:
        escaped = text.substr(span["start"] + 1, span["end"] - span["start"])
        return _unescape(escaped, _TEXT_ESCAPES)

    return F.transform(loss_spans, extract_target)


def compute_audit_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the turns and targets parsed from the window texts.

    Used to reconcile a formatted dataset with its source. Partial SHA-256 digests cannot be merged,
    so unlike formatting, this requires each conversation to fit in one row.
    """
    parsed = parse_turns(F.col("text"))
    new_turns = F.filter(parsed, lambda _, index: index >= F.col("n_repeated"))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    part = F.struct(
        "first_turn",
        F.concat_ws("", lines).alias("turns"),
        F.concat_ws("", targets(F.col("text"), F.col("loss_spans"))).alias("loss"),
    )
    conversations = (
        windows.withColumn("turns", new_turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_text = F.concat_ws("", "parts.loss")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "parts.turns"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, escapes: tuple) -> Column:
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role = _escape(text_or_empty("role"), _ROLE_ESCAPES)
    text = _escape(text_or_empty(), _TEXT_ESCAPES)
    return turns.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END)).alias(
            "rendered"
        ),
    ).withColumn(
        "tokens", F.greatest(count_tokens(F.col("rendered")), F.lit(1)).cast("long")
    )


def _build_spans(
    turns: DataFrame, budget: TokenBudget, steps: Steps | None = None
) -> DataFrame:
    """Return each span's `new` turns, `history` (the previous span's tail) and `system` turn.

    With `steps`, conversations are split into blocks, which makes every step read its input twice.
    """
    use_blocks = steps is not None
    materialize = steps.temporary if use_blocks else lambda df: df
    block_key = F.struct("is_unnumbered", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    turns = turns.withColumn("block", block_key)
    if use_blocks and build_hot_key_condition(turns, ["conv_id", "block"]) is not False:
        turns = materialize(_assign_range_blocks(turns))
    sort_cols = ["is_unnumbered", "turn", "rendered"]
    turn_order = Ordering(["conv_id"], sort_cols, F.col("block"), use_blocks)
    position_order = replace(
        turn_order, order=["place"], block=F.floor(F.col("place") / TURNS_PER_BLOCK)
    )

    increments = {
        "place": F.lit(1),
        "token_end": F.col("tokens"),
        "char_end": F.length("rendered"),
    }
    turns = materialize(running_sum(turns, turn_order, **increments).drop("block"))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    turns = running_max(
        turns, position_order, reserved=F.when(is_system, F.col("tokens")).otherwise(0)
    )
    turn_struct = F.struct(
        *increments, "tokens", "role", "rendered", is_system.alias("is_system")
    )
    spans = turns.groupBy("conv_id", _turn_span_index(budget).alias("span")).agg(
        F.min("place").alias("place"),
        F.sort_array(F.collect_list(turn_struct)).alias("new"),
    )

    new_turns = F.col("new")
    recent_start = F.size(new_turns) - budget.history_turns
    recent_turns = F.filter(
        new_turns, lambda turn, index: (index >= recent_start) & ~turn["is_system"]
    )
    spans = materialize(spans).withColumn("recent", recent_turns)
    spans = with_previous_row(spans, position_order, "prior", ["recent"])
    spans = running_max(
        materialize(spans),
        position_order,
        system=F.when(new_turns[0]["is_system"], new_turns[0]),
    )
    return spans.select(
        "conv_id", "place", "new", F.col("prior.recent").alias("history"), "system"
    )


def _assign_range_blocks(turns: DataFrame) -> DataFrame:
    """Assign `block` by range partitioning, to handle duplicate or missing turn numbers.

    Range boundaries are resampled for each job, so the result must be materialized before use.
    """
    # Turns shorter than the key prefix tie only if identical, so ties can safely span partitions.
    salt = F.when(F.length("rendered") < _OPENING, F.spark_partition_id())
    range_keys = [
        "conv_id",
        "is_unnumbered",
        "turn",
        F.left("rendered", F.lit(_OPENING)),
        "block",
    ]
    n_blocks = get_shuffle_partitions(turns.sparkSession)
    partitioned_df = turns.withColumn("block", salt).repartitionByRange(
        n_blocks, *range_keys
    )
    return partitioned_df.withColumn("block", F.spark_partition_id())


def _turn_span_index(budget: TokenBudget) -> Column:
    """Return a span key shared by turns that end in the same token stride after the system turn.

    A turn that starts more than `history_tokens` before its stride gets its own span. The system
    turn and the turn after it always belong to the first span.
    """
    reserved = F.col("reserved")
    end = F.col("token_end")
    start = end - F.col("tokens")
    stride = F.greatest(budget.tokens - budget.history_tokens - reserved, F.lit(1))
    stride_start = end - 1 - F.pmod(end - 1 - reserved, stride)
    return (
        F.when(start <= reserved, reserved)
        .when(stride_start - start > budget.history_tokens, -F.col("place"))
        .otherwise(stride_start)
    )


def _build_windows(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    new_turns = F.col("new")
    first_turn = new_turns[0]
    last_turn = F.element_at(new_turns, -1)
    history_cutoff = F.greatest(
        first_turn["token_end"] - first_turn["tokens"] - budget.history_tokens,
        last_turn["token_end"] + F.zeroifnull("system.tokens") - budget.tokens,
    )
    history = F.filter(
        "history", lambda turn: turn["token_end"] - turn["tokens"] >= history_cutoff
    )
    context = F.concat(F.array_compact(F.array("system")), history)
    # The first span has null history, and its new turns already include the system turn.
    windows = spans.withColumn(
        "turns", F.coalesce(F.concat(context, new_turns), new_turns)
    )
    windows = windows.withColumn("text", F.concat_ws("", "turns.rendered"))

    def get_text_span(turn: Column) -> Column:
        end = F.length("text") - (last_turn["char_end"] - turn["char_end"]).cast("int")
        start = (
            end
            - F.length(turn["rendered"])
            + len(TURN_START)
            + F.length(turn["role"])
            + 1
        )
        return F.struct(start.alias("start"), (end - len(TURN_END)).alias("end"))

    assistant_turns = F.filter(new_turns, lambda turn: turn["role"] == "assistant")
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return windows.select(
        "conv_id",
        F.col("place").alias("first_turn"),
        "text",
        n_tokens.alias("n_tokens"),
        (F.size("turns") - F.size(new_turns)).alias("n_repeated"),
        F.transform(assistant_turns, get_text_span).alias("loss_spans"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )
