"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps the natural
distribution and 0 makes it uniform. The exponent is found by bisection. Each source then fills its weighted share of
the token budget with as many full epochs as fit, plus a partial epoch from one more permutation of its blocks.

Documents are hashed into blocks of roughly equal size, and later stages are partitioned by block, so a dominant
source does not cause skew. Neither sources nor blocks are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.runtime import unpack_row_struct
from grantmill.llm.words import WORD_PATTERN
from grantmill.operators.ordered import with_preceding_stats
from grantmill.operators.skew import salted_join
from grantmill.scratch import materialize

# Each pass over the sources covers five bisection steps, so four passes find the exponent to within 1e-6.
_BISECTIONS_PER_PASS = 5
_PASSES = 4
# The default target closes this fraction of the entropy gap to uniform weights, with _MIN_ENTROPY as a lower bound.
_GAP_CLOSURE_FRACTION = 0.5
_MIN_ENTROPY = 0.98


def temperature_weights(
    sources: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Add `exponent`, `weight` and token `quota` columns to a DataFrame with one `tokens` count per source.

    Uses the largest exponent up to 1 at which the entropy of the weights, relative to uniform weights, reaches
    `target_entropy`. The exponent is then increased, up to 1, until no source needs more than `max_epochs` epochs to
    fill `budget` (default: the total token count). Sources without tokens are dropped. Raises ValueError if even the
    natural distribution cannot fill the budget within that limit.

    The default target is the midpoint between the natural and uniform entropies, with a minimum of 0.98, so even
    slightly imbalanced sources are rebalanced.
    """
    if not 0 <= (target_entropy or 0) <= 1 or (budget or 0) < 0:
        raise ValueError(
            "the target entropy is a share from 0 to 1, and the budget is not negative"
        )
    sources = materialize(sources.filter("tokens > 0"))
    num_sources, total_tokens, min_tokens, weighted_log_sum = sources.agg(
        F.count("*"),
        F.sum("tokens"),
        F.min("tokens"),
        F.sum(F.col("tokens") * F.log("tokens")),
    ).first()
    if not num_sources:
        return sources.withColumns(
            {
                "exponent": F.lit(1.0),
                "weight": F.lit(0.0),
                "quota": F.lit(0).cast("long"),
            }
        )
    budget = total_tokens if budget is None else budget
    if budget > max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill a budget of {budget} in {max_epochs} epochs"
        )
    natural_entropy = math.log(total_tokens) - weighted_log_sum / total_tokens
    max_entropy = math.log(num_sources)
    default_target = max(
        natural_entropy + _GAP_CLOSURE_FRACTION * (max_entropy - natural_entropy),
        _MIN_ENTROPY * max_entropy,
    )
    target = default_target if target_entropy is None else target_entropy * max_entropy

    def is_too_low(exponent: float, normaliser: float, entropy: float) -> bool:
        smallest_source_epochs = (
            (min_tokens / total_tokens) ** exponent / normaliser * budget / min_tokens
        )
        return entropy >= target - 1e-12 or smallest_source_epochs > max_epochs

    token_share = F.col("tokens") / total_tokens
    exponent, normaliser = _bisect_exponent(sources, token_share, is_too_low)
    weight = F.pow(token_share, exponent) / normaliser
    quota = F.least(F.round(weight * budget), F.col("tokens") * max_epochs).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    sources: DataFrame,
    token_share: Column,
    is_too_low: Callable[[float, float, float], bool],
) -> tuple[float, float]:
    """Return the largest exponent satisfying `is_too_low(exponent, normaliser, entropy)`, and its normaliser."""
    low, step = 0.0, 1.0
    for _ in range(_PASSES):
        step /= 2**_BISECTIONS_PER_PASS
        grid = [low + step * index for index in range(2**_BISECTIONS_PER_PASS + 1)]
        raw_weight = F.pow(token_share, "exponent")
        grid_stats = (
            sources.withColumn("exponent", F.explode(F.lit(grid)))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight),
                F.log(F.sum(raw_weight))
                - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight),
            )
        )
        points = sorted(grid_stats.collect())
        left, right = 0, len(points)
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (
                (middle, right) if is_too_low(*points[middle]) else (left, middle)
            )
        low, normaliser, _ = points[left]
        if low >= 1:
            break
    return low, normaliser


def mix_sources(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 100_000,
    seed: int = 0,
    tokens: Column | None = None,
    describe: bool = True,
) -> DataFrame:
    """Resample documents using `temperature_weights`, returning one row for each time a document is sampled.

    If `describe` is set, adds `n_tokens`, `source_weight`, a zero-based `epoch` and `mix_position`, the fraction of
    the source's quota that precedes the row. Sorting by `mix_position` interleaves the sources. Each source fills
    its quota and overshoots by less than one document. `tokens` is the document size expression and defaults to the
    word count of `text`. The result is deterministic for a given `seed`, regardless of partitioning.

    A null `source` is treated as a separate source. Documents without tokens (null or empty text) use no quota and
    are sampled according to their position in the permutation; sources with only such documents are dropped.
    Duplicate rows and null `doc_id` values get no special handling. The four added columns overwrite existing
    columns of the same name.
    """
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
    )
    doc_sizes = materialize(rows.drop("row"))
    # Count one extra token per document; otherwise a source of mostly empty documents would get too few blocks.
    num_blocks = F.ceil(F.sum(F.col("n_tokens") + 1) / block_tokens).alias("blocks")
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), num_blocks
    )
    source_weights = temperature_weights(
        source_totals, budget, target_entropy, max_epochs
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        weighted = salted_join(
            df, source_weights.drop("exponent"), ["source"], heavy=doc_sizes
        )
        return weighted.withColumn("block", F.pmod("draw", "blocks"))

    preceding_window = (
        Window.partitionBy("source", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = assign_blocks(rows).withColumn(
        "in_block", F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0))
    )
    scheduled = with_offsets.join(
        _schedule_block_reads(assign_blocks(doc_sizes), seed), ["source", "block"]
    )
    token_offset = F.col("block_start") + F.col("in_block")
    metadata_columns = {
        "n_tokens": F.col("n_tokens"),
        "source_weight": F.col("weight"),
        "epoch": F.col("epoch"),
        "mix_position": token_offset / F.col("quota"),
    }
    return unpack_row_struct(
        scheduled.filter(token_offset < F.col("quota")),
        **(metadata_columns if describe else {}),
    )


def _schedule_block_reads(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each (`block`, `epoch`) that starts within its source's quota, with its starting token offset."""
    blocks = doc_sizes.groupBy("source", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("int(quota div tokens)")))
    )
    permuted = materialize(
        block_epochs.withColumn(
            "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
        )
    )
    with_offsets = with_preceding_stats(
        permuted,
        ["source"],
        ["epoch", "turn", "block"],
        totals={"block_start": F.col("size")},
    )
    return with_offsets.filter("block_start < quota").select(
        "source", "block", "epoch", "block_start"
    )
