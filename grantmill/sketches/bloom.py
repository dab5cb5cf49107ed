"""A blocked Bloom filter stored as a table, so it can be built and probed without collecting it on one node.

Each key hashes to one block of eight 64-bit words and sets one bit in each word (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters"). Each block is a row, and probing is a join on the block index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Gives a false positive rate of about 0.5% at 1.5 bytes per key.
BITS_PER_KEY = 12

_WORDS = [f"word_{index}" for index in range(8)]
_SCHEMA = ", ".join(f"{name} bigint" for name in ["block", *_WORDS, "block_count"])


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_mask_sql(key: str, word: str) -> str:
    return f"shiftleft(1L, int(xxhash64(`{key}`, '{word}') & 63))"


@dataclass(frozen=True)
class BloomFilter:
    """A persisted Bloom filter over a set of keys. Membership tests have no false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, path: str) -> BloomFilter:
        """Build a filter from the non-null keys and write it to a new directory at `path`."""
        keys = df.select(key).dropna()
        distinct_count = keys.agg(F.approx_count_distinct(key)).first()[0]
        block_count = max(
            1, math.ceil(distinct_count * BITS_PER_KEY / (64 * len(_WORDS)))
        )
        blocks = keys.groupBy(_block_index(key, block_count).alias("block")).agg(
            *[
                F.expr(f"bit_or({_bit_mask_sql(key, word)}) AS {word}")
                for word in _WORDS
            ]
        )
        blocks.withColumn(
            "block_count", F.lit(block_count).cast("bigint")
        ).write.parquet(path)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load the filter that `build` wrote to `path`."""
        blocks = spark.read.schema(_SCHEMA).parquet(path)
        first_row = blocks.select("block_count").first()
        return cls(
            blocks.drop("block_count"), first_row.block_count if first_row else 1
        )

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add boolean `output_col`, where false means the key is definitely absent. Keys in `df` should be unique."""
        with_block = df.withColumn("block", _block_index(key, self.block_count)).join(
            self.blocks, "block", "left"
        )
        all_bits_set = F.expr(
            " AND ".join(
                f"({word} & {_bit_mask_sql(key, word)}) != 0" for word in _WORDS
            )
        )
        return with_block.select(
            *df.columns, all_bits_set.eqNullSafe(True).alias(output_col)
        )
