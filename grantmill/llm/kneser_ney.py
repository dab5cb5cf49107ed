"""Per-language byte-level n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman).

Modeling UTF-8 bytes requires no vocabulary or word segmentation, so every n-gram of every text is counted. It also
limits key skew: a context has at most 256 continuations, regardless of its frequency.

The model scores its own training data, so singleton n-grams are fully discounted. Otherwise it would memorize
gibberish and rate it as more predictable than prose.

Spark counts and discounts the n-grams. The model is then stored as sorted hash arrays, with parallel arrays holding
the log-probability or back-off weight for each hash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.arrays import (
    mix,
    sizes_to_offsets,
    pack_lists,
    slices_by_bytes,
    text_bytes,
    unpack_values,
)
from grantmill.llm.runtime import (
    ship_library,
    low_disk_usage,
    text_udf,
    unpack_row_struct,
)
from grantmill.operators.skew import salted_join
from grantmill.scratch import discard, materialize, materialize_and_count

# Also the broadcast threshold. Each n-gram takes about 16 bytes.
GRAMS_PER_SHARD = 4_000_000
# Larger blocks deduplicate better: a smaller fraction of their n-grams is distinct.
BLOCK_BYTES = 32 << 20

# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
_BEGIN, _END = 0xFE, 0xFF
_UNIFORM_PROBABILITY = 1 / 256
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# N-grams are packed into little-endian 64-bit integers. Lookup keys reserve the high byte for the length.
_MAX_ORDER = 7
_BACK_OFF_FLAG = 0x80
_COUNTS_PER_TASK = 2_000_000
# Per-row overhead added to the text size when assigning blocks.
_BYTES_PER_ROW = 32
# Added before rounding so that weight sums ending in .5 round up regardless of summation order.
_EPSILON = 1e-6


@dataclass(frozen=True)
class HashArrays:
    """One language's model, or a shard of it, stored as sorted hashes and their natural-log weights."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_bytes(cls, hashes: bytes = b"", weights: bytes = b"") -> HashArrays:
        """Deserialize the arrays. With no arguments, return an empty model."""
        return cls(np.frombuffer(hashes, np.uint64), np.frombuffer(weights, np.float32))

    def log_probabilities(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return the log-probability of each n-gram's last byte given its context, backing off for unseen n-grams."""
        if not (length and len(ngrams) and len(self.hashes)):
            return np.full(len(ngrams), math.log(_UNIFORM_PROBABILITY))
        found, result = self._look_up(_key(ngrams, length))
        unseen = ngrams[~found]
        _, back_off = self._look_up(
            _key(unseen & _byte_mask(length - 1), length | _BACK_OFF_FLAG)
        )
        result[~found] = back_off + self.log_probabilities(unseen >> 8, length - 1)
        return result

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        found = self.hashes[indices] == keys
        return found, np.where(found, self.weights[indices], np.float64(0))


@dataclass(frozen=True)
class LanguageModels:
    """Sharded per-language models. `arrays` holds the `hashes` and `weights` for each `lang` and `shard`.

    N-grams are sharded by the last two bytes of their context. Unigrams and bigrams are replicated to every shard,
    so back-off never needs a cross-shard lookup.
    """

    arrays: DataFrame
    order: int
    shards: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 5,
        grams_per_shard: int = GRAMS_PER_SHARD,
        weight: Column | None = None,
    ) -> LanguageModels:
        """Train on the full `text` of every row. A null `lang` or `text` is treated as an empty string.

        Each occurrence is weighted by its row's `weight` (default 1). Totals are rounded, with a minimum of 1.
        """
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"the order is between 1 and {_MAX_ORDER}")
        ship_library(documents.sparkSession)
        weight = F.lit(1.0) if weight is None else weight
        with low_disk_usage(documents.sparkSession):
            counts, num_ngrams = materialize_and_count(
                _adjusted_counts(documents, order, weight)
            )
            # Use an odd shard count so that both context bytes affect the shard assignment.
            num_shards = num_ngrams // grams_per_shard * 2 + 1
            context_shard = F.array(
                F.expr("shiftright(gram, 8 * (length - 3)) & 65535") % num_shards
            )
            sharded = _discounted_probabilities(counts).withColumn(
                "shard",
                F.explode(
                    F.when(F.col("length") > 2, context_shard).otherwise(
                        F.sequence(F.lit(0), F.lit(num_shards - 1))
                    )
                ),
            )
            schema = "lang string, shard long, hashes binary, weights binary"
            return cls(
                materialize(
                    sharded.groupBy("lang", "shard").applyInArrow(
                        _interpolate_and_pack_shard, schema
                    )
                ),
                order,
                num_shards,
            )

    def with_log_probability(
        self, documents: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Add or replace `log_probability`: the natural log-probability of `text` under the model for its `lang`.

        The score includes the end-of-text sentinel. Languages without a model use a uniform byte distribution.
        If all models fit in one shard, they are broadcast to avoid shuffling the texts. Larger models stay
        distributed, and each block of about `block_bytes` of text looks up its distinct n-grams once. Both
        strategies produce the same scores.
        """
        rows = documents.select(F.struct("*").alias("row"))
        scored = (
            self._score_in_place(rows)
            if self.shards == 1
            else self._score_by_block(rows, block_bytes)
        )
        return unpack_row_struct(scored, log_probability=F.col("log_probability"))

    def _score_in_place(self, rows: DataFrame) -> DataFrame:
        spark, order = rows.sparkSession, self.order
        serialized_models = {
            row.lang: (row.hashes, row.weights) for row in self.arrays.collect()
        }
        broadcast_models = spark.sparkContext.broadcast(serialized_models)

        def score_batch(texts: pa.Array, languages: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for language, indices in _group_indices(languages):
                model = HashArrays.from_bytes(*broadcast_models.value.get(language, ()))
                scores[indices] = _sum_by_text(
                    texts.take(indices),
                    order,
                    partial(model.log_probabilities, length=order),
                )
            return pa.array(scores)

        return rows.withColumn(
            "log_probability",
            text_udf(spark, score_batch, "double")("row.text", _language("row.lang")),
        )

    def _score_by_block(self, rows: DataFrame, block_bytes: int) -> DataFrame:
        """Score blocks of consecutive rows, so frequent languages, n-grams or duplicates cannot skew block sizes."""
        order, num_shards = self.order, self.shards
        ship_library(rows.sparkSession)
        with low_disk_usage(rows.sparkSession):
            # Materialize because a retried task may assign different ids.
            rows_with_ids = materialize(
                rows.withColumns(
                    {
                        "number": F.monotonically_increasing_id(),
                        "block": _block_id(
                            F.coalesce(F.octet_length("row.text"), F.lit(0))
                            + _BYTES_PER_ROW,
                            block_bytes,
                        ),
                    }
                )
            )
            texts = rows_with_ids.select(
                "number", "block", _text("row.text"), _language("row.lang")
            )
            requests = materialize(
                texts.mapInArrow(
                    lambda batches: _build_lookup_requests(batches, order, num_shards),
                    "lang string, block long, shard long, grams binary",
                )
            )
            responses = self._answers(requests, block_bytes).groupBy("lang", "block")
            scores = materialize(
                texts.groupBy("lang", "block")
                .cogroup(responses)
                .applyInArrow(
                    lambda block, block_responses: _score_block(
                        block, block_responses, order
                    ),
                    "number long, log_probability double",
                )
            )
        discard(requests)
        return rows_with_ids.join(scores, "number")

    def _answers(self, requests: DataFrame, task_bytes: int) -> DataFrame:
        """Look up the `weights` for each request's `grams`. Hot shards are replicated across salt buckets (`lane`)."""
        order, join_keys = self.order, ["lang", "shard"]

        def look_up_weights(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            model = HashArrays.from_bytes(
                *shard["hashes"].to_pylist(), *shard["weights"].to_pylist()
            )
            ngram_arrays = (
                np.frombuffer(packed, np.int64)
                for packed in shard_requests["grams"].to_pylist()
            )
            weights = pa.array(
                [
                    model.log_probabilities(ngrams, order).tobytes()
                    for ngrams in ngram_arrays
                ],
                pa.binary(),
            )
            return shard_requests.select(["lang", "block", "grams"]).append_column(
                "weights", weights
            )

        salt_counts = materialize(
            requests.groupBy(join_keys).agg(
                F.ceil(F.sum(F.length("grams")) / task_bytes).alias("lanes")
            )
        )
        salted_requests = salted_join(requests, salt_counts, join_keys).withColumn(
            "lane", F.pmod(F.xxhash64("block"), "lanes")
        )
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias(
            "lane"
        )
        replicas = self.arrays.join(salt_counts, join_keys).select(
            *join_keys, "hashes", "weights", exploded_salt
        )
        cogrouped = salted_requests.groupBy(*join_keys, "lane").cogroup(
            replicas.groupBy(*join_keys, "lane")
        )
        return cogrouped.applyInArrow(
            look_up_weights, "lang string, block long, grams binary, weights binary"
        )


def _text(name: str) -> Column:
    return F.make_valid_utf8(name).alias("text")


def _language(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias("lang")


def _block_id(row_bytes: Column, block_bytes: int) -> Column:
    """Assign ids that group a partition's consecutive rows into blocks of about `block_bytes`."""

    @F.arrow_udf("long")
    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for sizes in batches:
            offsets = total_bytes + sizes_to_offsets(sizes.to_numpy())
            total_bytes = offsets[-1]
            yield pa.array(base_id + offsets[:-1] // block_bytes)

    return assign_block_ids.asNondeterministic()(row_bytes)


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct n-grams of each block and language, packed into one row per target shard."""
    chunks = (
        batch[part] for batch in batches for part in slices_by_bytes(batch["text"])
    )
    block_chunks = (
        (block, rows.take(indices))
        for rows in chunks
        for block, indices in _group_indices(rows["block"])
    )
    for block, group in groupby(block_chunks, itemgetter(0)):
        ngrams_by_language: defaultdict[str, list[np.ndarray]] = defaultdict(list)
        for _, rows in group:
            for language, indices in _group_indices(rows["lang"]):
                ngrams_by_language[language].append(
                    pd.unique(_extract_ngrams(rows["text"].take(indices), order)[0])
                )
        for language, ngram_arrays in ngrams_by_language.items():
            ngrams = np.sort(pd.unique(np.concatenate(ngram_arrays)))
            ngram_shards = (ngrams >> 8 * max(order - 3, 0) & 0xFFFF) % num_shards
            shard_ids, sizes = np.unique(ngram_shards, return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(shard_ids)),
                    "block": pa.repeat(block, len(shard_ids)),
                    "shard": shard_ids,
                    "grams": pack_lists(
                        ngrams[np.argsort(ngram_shards, kind="stable")], sizes
                    ),
                }
            )


def _score_block(block: pa.Table, responses: pa.Table, order: int) -> pa.Table:
    """Compute the `log_probability` of each text in a block from the block's lookup responses."""
    ngrams = unpack_values(responses["grams"], np.int64)
    weights = unpack_values(responses["weights"], np.float64)
    # Deduplicate, since a block split across two tasks requests some n-grams twice.
    weight_by_ngram = pd.Series(weights, ngrams)[~pd.Index(ngrams).duplicated()]
    texts = block["text"].combine_chunks()
    scores = [
        _sum_by_text(
            texts[part], order, lambda keys: weight_by_ngram.loc[keys].to_numpy()
        )
        for part in slices_by_bytes(texts)
    ]
    return pa.table(
        {"number": block["number"], "log_probability": np.concatenate(scores)}
    )


def _sum_by_text(
    texts: pa.Array, order: int, weight_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the n-gram weights of each text. `weight_fn` receives each distinct n-gram only once."""
    ngrams, sizes = _extract_ngrams(texts, order)
    codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 15)
    return np.add.reduceat(
        weight_fn(unique_ngrams)[codes], sizes_to_offsets(sizes)[:-1]
    )


def _byte_mask(length: int | np.ndarray) -> int | np.ndarray:
    return (1 << 8 * length) - 1


def _key(ngrams: np.ndarray, tag: int | np.ndarray) -> np.ndarray:
    return mix(
        ngrams.view(np.uint64) | np.asarray(tag, np.uint64) << np.uint64(8 * _MAX_ORDER)
    )


def _group_indices(values: pa.Array) -> Iterator[tuple[str | int, np.ndarray]]:
    """Yield each distinct value with its indices, in order of first appearance."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return (
        (value, np.flatnonzero(codes == code))
        for code, value in enumerate(encoded.dictionary.to_pylist())
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text sentinel, and the n-gram count per text."""
    data, offsets = text_bytes(texts, bytes([_BEGIN]) * (order - 1), bytes([_END]))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    in_bounds = np.ones(len(data), bool)
    in_bounds[(offsets[1:, None] - np.arange(1, order)).ravel()] = False
    return (np.ndarray(len(data), "<i8", padded, strides=(1,)) & _byte_mask(order))[
        in_bounds
    ], np.diff(offsets) - order + 1


def _adjusted_counts(documents: DataFrame, order: int, weight: Column) -> DataFrame:
    """Compute the `occurrences` and adjusted `count` for each `gram` of each `length`.

    The two are equal at the highest order. Lower orders use the continuation count: the number of distinct
    preceding bytes.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts: defaultdict[str, list[pd.Series]] = defaultdict(list)

        def flush() -> Iterator[pa.RecordBatch]:
            while buffered_counts:
                language, parts = buffered_counts.popitem()
                total = pd.concat(parts).groupby(level=0).sum()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(total)),
                        "gram": total.index,
                        "count": total,
                    }
                )

        for rows in (
            batch[part] for batch in batches for part in slices_by_bytes(batch["text"])
        ):
            for language, indices in _group_indices(rows["lang"]):
                ngrams, sizes = _extract_ngrams(rows["text"].take(indices), order)
                codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 15)
                counts = np.bincount(
                    codes, np.repeat(rows["weight"].to_numpy()[indices], sizes)
                )
                buffered_counts[language].append(pd.Series(counts, unique_ngrams))
            if (
                sum(len(part) for parts in buffered_counts.values() for part in parts)
                > _COUNTS_PER_TASK
            ):
                yield from flush()
        yield from flush()

    texts = documents.select(
        _text("text"), _language("lang"), weight.cast("double").alias("weight")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "lang string, gram long, count double"
    )
    occurrences = F.greatest(F.floor(F.sum("count") + 0.5 + _EPSILON), F.lit(1))
    highest_order = materialize(
        partial_counts.groupBy("lang", "gram").agg(occurrences.alias("occurrences"))
    )
    levels = [highest_order.withColumn("count", F.col("occurrences"))]
    while len(levels) < order:
        suffixes = levels[-1].groupBy("lang", F.shiftright("gram", 8).alias("gram"))
        levels.append(
            suffixes.agg(
                F.sum("occurrences").alias("occurrences"), F.count("*").alias("count")
            )
        )
    return reduce(
        DataFrame.union,
        [
            level.withColumn("length", F.lit(order - i))
            for i, level in enumerate(levels)
        ],
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three `discounts` per language and length from the number of n-grams with counts 1 to 4."""
    count_of_counts = [F.count_if(F.col("count") == k) for k in range(1, 5)]
    ratio = F.try_divide(
        count_of_counts[0], count_of_counts[0] + 2 * count_of_counts[1]
    )
    estimates = [
        k - (k + 1) * ratio * F.try_divide(count_of_counts[k], count_of_counts[k - 1])
        for k in (1, 2, 3)
    ]
    is_valid = (F.least(*count_of_counts) > 0) & (F.least(*estimates) > 0)
    discounts = F.when(is_valid, F.array(*estimates)).otherwise(
        F.lit(list(_DEFAULT_DISCOUNTS))
    )
    return counts.groupBy("lang", "length").agg(discounts.alias("discounts"))


def _discounted_probabilities(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and the `back_off` weight of its context."""
    discount = F.get("discounts", F.least("count", F.lit(3)).cast("int") - 1)
    discounted = salted_join(
        counts, materialize(_estimate_discounts(counts)), ["lang", "length"]
    ).withColumns(
        {
            "discount": F.when(F.col("occurrences") == 1, 1).otherwise(discount),
            "context": F.expr("gram & (shiftleft(1L, 8 * (length - 1)) - 1)"),
        }
    )
    context_window = Window.partitionBy("lang", "length", "context")
    total = F.sum("count").over(context_window)
    return discounted.select(
        "lang",
        "length",
        "gram",
        ((F.col("count") - F.col("discount")) / total).alias("own"),
        (F.sum("discount").over(context_window) / total).alias("back_off"),
    )


def _interpolate_and_pack_shard(shares: pa.Table) -> pa.Table:
    """Interpolate a shard's probabilities from lowest to highest order and pack them as one row of sorted arrays."""
    ngrams, lengths = (
        shares[name].to_numpy().astype(np.int64) for name in ("gram", "length")
    )
    discounted, back_off = (shares[name].to_numpy() for name in ("own", "back_off"))
    keys = _key(ngrams, lengths)
    suffix_indices = pd.Index(keys).get_indexer(_key(ngrams >> 8, lengths - 1))
    probabilities = discounted + back_off * _UNIFORM_PROBABILITY
    for length in range(2, lengths.max() + 1):
        mask = lengths == length
        probabilities[mask] = (
            discounted[mask] + back_off[mask] * probabilities[suffix_indices[mask]]
        )
    context_keys = _key(ngrams & _byte_mask(lengths - 1), lengths | _BACK_OFF_FLAG)
    hashes, first_indices = np.unique(
        np.concatenate([keys, context_keys]), return_index=True
    )
    weights = np.log(np.concatenate([probabilities, back_off])[first_indices]).astype(
        np.float32
    )
    shard_key = {name: shares[name][:1] for name in ("lang", "shard")}
    return pa.table(
        {**shard_key, "hashes": [hashes.tobytes()], "weights": [weights.tobytes()]}
    )
