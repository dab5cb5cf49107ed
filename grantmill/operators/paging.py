"""Document pagination."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.ordered import with_row_index
from grantmill.operators.releases import deduplicate_releases
from grantmill.operators.reshape import project_fields
from grantmill.session import shuffle_partitions

# Tasks assemble pages in memory, so limit each task to roughly this many documents.
_DOCUMENTS_PER_TASK = 20_000


class Pagination:
    """An index of each selected release's position in its response. `sizes` holds the release count per response.

    `selected_df` has one row per release: its `doc_seq`, its response name (`reply`) and its `sort_key` within that
    response. `reply` must have low cardinality, such as one value per quarter. Only these narrow rows are sorted.
    """

    def __init__(self, selected_df: DataFrame):
        self.numbered = with_row_index(selected_df, ["reply"], ["sort_key"], "index")
        self.sizes: dict[str, int] = dict(
            self.numbered.groupBy("reply").count().collect()
        )

    def envelopes(
        self, releases_df: DataFrame, fields: Sequence[str], page_size: int
    ) -> DataFrame:
        """Return one row per page: `reply`, 1-based `page_no`, `patents`, `count` and `total_patent_count`."""
        num_pages = sum(math.ceil(size / page_size) for size in self.sizes.values())
        parallelism = min(num_pages, shuffle_partitions(releases_df.sparkSession))
        min_partitions = sum(self.sizes.values()) // _DOCUMENTS_PER_TASK + 1

        documents_df = deduplicate_releases(
            releases_df, F.struct(*project_fields(fields)).alias("document")
        )
        page_index_df = self.numbered.withColumn(
            "page_no", F.expr(f"int(index div {page_size}) + 1")
        )
        paged_df = documents_df.join(page_index_df, "doc_seq").repartition(
            max(parallelism, min_partitions), "reply", "page_no"
        )
        response_size = F.from_json(
            F.lit(json.dumps(self.sizes)), "map<string, bigint>"
        )[F.col("reply")]
        return paged_df.groupBy("reply", "page_no").agg(
            F.sort_array(F.collect_list(F.struct("index", "document")))[
                "document"
            ].alias("patents"),
            F.count("*").alias("count"),
            response_size.alias("total_patent_count"),
        )
