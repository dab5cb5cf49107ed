"""Split conversations into training windows within a token budget, using only built-in Spark functions.

Prefix sums give each turn a token offset, and the offsets are bucketed into ranges (cells). The turns that start in
a cell form one window, with the system turn and the last few preceding turns as context. If the last turn extends
too far past the cell, it gets its own window. Every turn is therefore *fresh* (not repeated as context) in exactly one
window, and can be a loss target only there. No step holds more than one cell of a conversation.

Regular conversations are shuffled once, and every later step reuses that partitioning. A skewed conversation, too
large for one task, gets the same windows from range-partitioned sums, and its cells are distributed across the cluster.

A turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. These three markers are escaped in roles and
texts by inserting a backslash after the ``<``, even if backslashes are already present. Text is otherwise unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.runtime import low_disk_usage
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.skew import find_skewed_keys

_OPEN = "<turn>"
_SEPARATOR = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
# One token for each marker, and one for the role.
_TEMPLATE_TOKENS = 4
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}{1,3}|\S"


def escape_markers(text: Column) -> Column:
    """Escape all chat template markers in `text`."""
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape_markers(text: Column) -> Column:
    """Reverse `escape_markers`, restoring the original text."""
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def chat_windows(
    turns: DataFrame,
    budget: int = 2_048,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as windows of whole turns, one row per window:

    - `conv_id`, and `first_turn`: the zero-based position of the window's first fresh turn in the conversation;
    - `n_repeated` and `n_fresh`: the number of context turns, and of fresh turns that follow them;
    - `n_tokens`, and `over_budget`, which is true only if a single turn plus the system turn exceeds `budget`;
    - the formatted `text`, and `loss_spans`: the span of each fresh assistant text, in zero-based code points.

    The context is the latest system turn plus as many of the turns since then as fit in `history` tokens, capped at
    half the budget left after the system turn. Turns are never truncated. `tokens` is the token count of a turn's
    text; the default counts runs of letters, groups of up to three digits and other non-whitespace characters.

    A null text or role is treated as empty. Rows with a null `conv_id` form one conversation, and a null `turn` sorts
    first. Rows with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget is positive, and the history is not negative")
    tokens = F.regexp_count("text", F.lit(_TOKEN_PATTERN)) if tokens is None else tokens
    skewed_keys = list(find_skewed_keys(turns, ["conv_id"]))
    is_skewed = F.xxhash64("conv_id").isin(skewed_keys)
    windows = _build_windows(
        _with_turn_offsets(turns.filter(~is_skewed), tokens, in_slices=False),
        budget,
        history,
    )
    if not skewed_keys:
        return windows
    return windows.unionByName(
        _build_windows(
            _with_turn_offsets(turns.filter(is_skewed), tokens, in_slices=True),
            budget,
            history,
        )
    )


def _build_windows(
    turns_with_offsets: DataFrame, budget: int, history: int
) -> DataFrame:
    """Group the turns by cell, and format each cell's windows."""
    available_tokens = F.greatest(
        budget - F.coalesce("system.tokens", F.lit(0)), F.lit(1)
    )
    overlap = F.least(F.lit(history), F.floor(available_tokens / 2))
    # The first cell needs no history, so it is `overlap` tokens longer. Turns near a cell's end also go to the next.
    own_cell = F.floor(
        F.greatest(F.col("said.start") - overlap, F.lit(0))
        / (available_tokens - overlap)
    )
    next_cell = F.floor(F.col("said.start") / (available_tokens - overlap))
    cell_turns = turns_with_offsets.select(
        "*", F.explode(F.array_distinct(F.array(own_cell, next_cell))).alias("cell")
    )
    is_own_cell = F.col("cell") == own_cell
    is_system = F.col("said.role") == "system"
    cells = cell_turns.groupBy("conv_id", "section", "cell").agg(
        F.any_value("system").alias("system"),
        F.max(
            F.when(is_own_cell & is_system, F.col("said.position")).otherwise(-1)
        ).alias("system_position"),
        F.max(overlap).alias("recall"),
        F.min(F.when(is_own_cell, F.col("said.position"))).alias("first_turn"),
        F.min(F.when(is_own_cell, F.col("said.start") - overlap)).alias("earliest"),
        F.sort_array(F.collect_list(F.when(~is_system, F.col("said")))).alias("turns"),
    )
    trimmed_cells = cells.withColumn(
        "turns", F.filter("turns", lambda turn: turn["start"] >= F.col("earliest"))
    )
    windows = trimmed_cells.filter("first_turn IS NOT NULL").select(
        "conv_id", F.inline(_windows_of_cell(budget))
    )
    n_repeated = F.size(
        F.filter("turns", lambda turn: turn["position"] < F.col("first_turn"))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        n_repeated.alias("n_repeated"),
        (F.size("turns") - n_repeated).alias("n_fresh"),
        _total_tokens(F.col("turns")).alias("n_tokens"),
        (_total_tokens(F.col("turns")) > budget).alias("over_budget"),
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        _loss_spans(F.col("turns"), F.col("first_turn")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (F.substring_index(turn, _SEPARATOR, side) for side in (1, -1))
        return F.struct(
            unescape_markers(F.substr(role, F.lit(len(_OPEN) + 1))).alias("role"),
            unescape_markers(content).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def loss_text(text: Column, spans: Column) -> Column:
    """Concatenate the unescaped text covered by a formatted window's loss mask."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: unescape_markers(
                text.substr(span["start"] + 1, span["length"])
            ),
        ),
        "",
    )


def round_trip_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's parsed turns and loss text, for validation against the source.

    `turns_sha256` covers the role, newline, text and newline of its `n_turns` fresh turns. `loss_chars` and
    `loss_sha256` cover all text in the loss mask, and `formatted_chars` all windows. SHA-256 cannot be partially
    aggregated, so unlike formatting, this collects each conversation into one row.
    """
    fresh_turns = F.slice(
        parse_turns(F.col("text")), F.col("n_repeated") + 1, F.col("n_fresh")
    )
    fresh_text = F.array_join(
        F.transform(
            "fresh",
            lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
        ),
        "",
    )
    part = F.struct(
        "first_turn",
        fresh_text.alias("said"),
        loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    conversations = (
        windows.withColumn("fresh", fresh_turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("fresh")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
    )
    target_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(target_text).cast("long").alias("loss_chars"),
        F.sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("long").alias("n_windows"),
    )


def _with_turn_offsets(turns: DataFrame, tokens: Column, in_slices: bool) -> DataFrame:
    """Return each turn as a `said` struct with its `position` and `start` token offset, plus the active `system` turn.

    A system turn begins a new `section`. It does not advance the offset, as it counts against each window's budget.
    """
    sized_turns = turns.select(
        "conv_id",
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
        (F.greatest(tokens, F.lit(0)).cast("long") + _TEMPLATE_TOKENS).alias("tokens"),
    )
    is_system = F.col("role") == "system"
    system_turn = F.when(is_system, F.struct("tokens", "text"))
    totals = {
        "position": F.lit(1),
        "start": F.when(~is_system, F.col("tokens")),
        "section": is_system.cast("int"),
    }
    order_by = ["turn", "role", "text", "tokens"]
    if in_slices:
        with low_disk_usage(turns.sparkSession):
            with_offsets = with_preceding_stats(
                sized_turns,
                ["conv_id"],
                order_by,
                totals=totals,
                previous={"system": system_turn},
            )
    else:
        preceding_rows = (
            Window.partitionBy("conv_id")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_sums = {
            name: F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
            for name, value in totals.items()
        }
        with_offsets = sized_turns.withColumns(
            {
                **prefix_sums,
                "system": F.last(system_turn, ignorenulls=True).over(preceding_rows),
            }
        )
    return with_offsets.select(
        "conv_id",
        F.struct("position", "start", "tokens", "role", "text").alias("said"),
        (F.col("section") + totals["section"]).alias("section"),
        F.coalesce(system_turn, "system").alias("system"),
    )


def _windows_of_cell(budget: int) -> Column:
    """Build a cell's windows as (`first_turn`, `turns`) structs: one, or two if the last turn does not fit."""
    turns = F.col("turns")
    first_turn = F.col("first_turn")
    system = F.col("system")
    last_turn = F.try_element_at(turns, F.lit(-1))
    available_tokens = budget - F.coalesce(system["tokens"], F.lit(0))
    system_turn = F.struct(
        F.col("system_position").alias("position"),
        F.lit(0).cast("long").alias("start"),
        system["tokens"].alias("tokens"),
        F.lit("system").alias("role"),
        system["text"].alias("text"),
    )

    def build_window(first_fresh: Column, window_turns: Column) -> Column:
        all_turns = F.when(system.isNull(), window_turns).otherwise(
            F.array_prepend(window_turns, system_turn)
        )
        return F.struct(first_fresh.alias("first_turn"), all_turns.alias("turns"))

    overlap = F.greatest(
        F.least("recall", available_tokens - last_turn["tokens"]), F.lit(0)
    )
    split_windows = F.array(
        build_window(
            first_turn,
            F.filter(turns, lambda turn: turn["position"] < last_turn["position"]),
        ),
        build_window(
            last_turn["position"],
            F.filter(turns, lambda turn: turn["start"] >= last_turn["start"] - overlap),
        ),
    )
    # If the last turn is the only fresh one, drop the first window, which would contain only repeated context.
    required_windows = F.when(
        last_turn["position"] > first_turn, split_windows
    ).otherwise(F.slice(split_windows, 2, 1))
    return F.when(
        last_turn.isNull() | (_total_tokens(turns) <= available_tokens),
        F.array(build_window(first_turn, turns)),
    ).otherwise(required_windows)


def _total_tokens(turns: Column) -> Column:
    return F.aggregate(
        turns, F.lit(0).cast("long"), lambda total, turn: total + turn["tokens"]
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(_OPEN),
        escape_markers(turn["role"]),
        F.lit(_SEPARATOR),
        escape_markers(turn["text"]),
        F.lit(_CLOSE),
    )


def _loss_spans(turns: Column, first_turn: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["end"]
            + len(_OPEN)
            + F.length(escape_markers(turn["role"]))
            + len(_SEPARATOR)
        )
        length = F.length(escape_markers(turn["text"]))
        is_target = (turn["role"] == "assistant") & (turn["position"] >= first_turn)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(is_target, extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(_CLOSE)).alias("end"), spans.alias("spans")
        )

    initial_value = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start int, length int>>").alias("spans"),
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
