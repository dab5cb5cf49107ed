"""The landing zone: JSON Lines files partitioned as ``window_end=<day>/run_date=<day>``, one page per line.

A line is either an envelope written by an extraction (`patents`, `count`, `total_patent_count`) or a fetch record,
which stores the raw response unchanged in `body`. The readers support both formats.

Each extraction records the releases it lands in a manifest under ``_extractions``. Catch-up runs use the manifests
to skip releases that have already landed, and readers use them to ignore runs superseded by a later full extraction
of the same spec and window. Superseded runs are never deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantmill.operators.reshape import explode_list
from grantmill.schemas import ALL_FIELDS, document_schema
from grantmill.sources import files
from grantmill.sources.replies import (
    JSON_WRITE_OPTIONS,
    JSON_READ_OPTIONS,
    document_count,
    parse_replies,
)
from grantmill.sources.tables import SCHEMAS

_PARTITION_SCHEMA = "window_end date, run_date date"


class IncompleteBatch(RuntimeError):
    """The number of stored documents does not match the reported total."""


class Extraction(NamedTuple):
    """An extraction run. `spec` is the spec's digest; `whole` is True for a full run, False for an incremental one."""

    spec: str
    whole: bool
    window_end: date
    run_date: date


class Landing:
    """A landing zone under `root`.

    The read methods cover the entire zone, one window, or one run of a window. They list only that directory, and
    fail if it is missing or contains a corrupt file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(
        self, window_end: date | None = None, run_date: date | None = None
    ) -> str:
        """Return the path of one run, one window, or the entire zone."""
        if run_date:
            return f"{self.root}/window_end={window_end or '*'}/run_date={run_date}"
        return f"{self.root}/window_end={window_end}" if window_end else self.root

    def has(self, window_end: date | None = None, run_date: date | None = None) -> bool:
        """Return whether a partition exists for this window or run."""
        return (
            files.glob_last_path(self.spark, self.folder(window_end, run_date))
            is not None
        )

    def windows(self) -> list[date]:
        """Return the end dates of the landed windows in ascending order."""
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no landing zone at {self.root}")
        names = files.glob_names(self.spark, f"{self.root}/window_end=*")
        return [date.fromisoformat(name.removeprefix("window_end=")) for name in names]

    def runs(self, window_end: date) -> list[date]:
        """Return a window's run dates in ascending order, excluding superseded runs."""
        names = files.glob_names(self.spark, f"{self.folder(window_end)}/run_date=*")
        run_dates = [
            date.fromisoformat(name.removeprefix("run_date=")) for name in names
        ]
        superseded = self._replaced_runs()
        return [
            run_date
            for run_date in run_dates
            if (window_end, run_date) not in superseded
        ]

    def note_extraction(
        self, spec_digest: str, is_full: bool, releases: DataFrame
    ) -> None:
        """Write a manifest of `window_end`, `run_date` and `doc_seq`. It takes effect once the run has landed."""
        writer = releases.write.partitionBy("window_end", "run_date").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._notes(spec_digest, is_full)
        )

    def extractions(self) -> list[Extraction]:
        """Return the runs that have both a manifest and landed data."""
        manifest_paths = files.glob_paths(
            self.spark, f"{self._notes('*', '*')}/window_end=*/run_date=*"
        )
        partitions = [
            [name.partition("=")[2] for name in path.split("/")[-4:]]
            for path in manifest_paths
        ]
        runs = [
            Extraction(spec, full == "True", *map(date.fromisoformat, dates))
            for spec, full, *dates in partitions
        ]
        return [
            run
            for run in runs
            if files.exists(self.spark, self.folder(run.window_end, run.run_date))
        ]

    def extracted_releases(self, spec_digest: str) -> DataFrame:
        """Return the `doc_seq` of every release landed for a spec, excluding superseded runs."""
        superseded = self._replaced_runs()
        manifest_paths = [
            f"{self._notes(spec_digest, run.whole)}/window_end={run.window_end}/run_date={run.run_date}"
            for run in self.extractions()
            if run.spec == spec_digest
            and (run.window_end, run.run_date) not in superseded
        ]
        return self.spark.read.schema("doc_seq bigint").parquet(*manifest_paths)

    def _notes(self, spec_digest: str, is_full: bool | str) -> str:
        return f"{self.root}/_extractions/spec={spec_digest}/whole={is_full}"

    def _replaced_runs(self) -> set[tuple[date, date]]:
        runs = sorted(self.extractions())
        latest_full_run_dates = {
            (run.spec, run.window_end): run.run_date for run in runs if run.whole
        }
        return {
            (run.window_end, run.run_date)
            for run in runs
            if run.run_date
            < latest_full_run_dates.get((run.spec, run.window_end), date.min)
        }

    def land(self, pages: DataFrame, window_end: date | None = None) -> None:
        """Write envelopes or fetch records, overwriting only the affected partitions.

        If `window_end` is given, only that window is written, and its directory is created even if it has no pages.
        """
        if window_end:
            pages = pages.filter(F.col("window_end") == window_end)
            files.make_folder(self.spark, self.folder(window_end))
        writer = pages.write.partitionBy("window_end", "run_date").mode("overwrite")
        writer.options(partitionOverwriteMode="dynamic", **JSON_WRITE_OPTIONS).json(
            self.root
        )

    def _read(self, schema: str, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(schema).options(
            **JSON_READ_OPTIONS, basePath=self.root, mode="FAILFAST"
        )
        pages = reader.json(list(paths))
        if superseded := [
            f"{window_end} {run_date}" for window_end, run_date in self._replaced_runs()
        ]:
            return pages.filter(
                ~F.concat_ws(" ", "window_end", "run_date").isin(superseded)
            )
        return pages

    def signature(self, window_end: date, run_dates: Sequence[date] = ()) -> str:
        """Return a digest of the file names in a window, optionally limited to the given runs.

        Every write generates new file names, so the digest changes whenever data lands.
        """
        partition_paths = [
            self.folder(window_end, run_date) for run_date in run_dates or [None]
        ]
        file_paths = (
            self.spark.read.option("basePath", self.root)
            .text(partition_paths)
            .inputFiles()
        )
        names = sorted(path.rpartition("window_end=")[2] for path in file_paths)
        return hashlib.sha256("\n".join(names).encode()).hexdigest()

    def replies(
        self, window_end: date | None = None, run_date: date | None = None
    ) -> DataFrame:
        """Read the landed fetch records as they were passed to `land`."""
        return self._read(
            SCHEMAS["reply_pages"].toDDL(), self.folder(window_end, run_date)
        )

    def documents(
        self,
        window_end: date | None = None,
        run_date: date | None = None,
        fields: Iterable[str] = ALL_FIELDS,
    ) -> DataFrame:
        """Return one row per landed document: `window_end`, `page_id`, `position` and the requested fields."""
        return self.documents_in([self.folder(window_end, run_date)], fields)

    def documents_in(
        self, paths: Iterable[str], fields: Iterable[str] = ALL_FIELDS
    ) -> DataFrame:
        """Like `documents`, but read several partitions of this zone in one scan."""
        return explode_list(
            self.pages_in(paths, document_schema(fields)),
            "patents",
            keep=["window_end", "page_id"],
        )

    def pages_in(self, paths: Iterable[str], document_type: DataType) -> DataFrame:
        """Return one row per landed page: `window_end`, `page_id` and `patents`, an array of `document_type`."""
        schema = f"page_id bigint, body string, patents array<{document_type.simpleString()}>, {_PARTITION_SCHEMA}"
        pages = self._read(schema, *paths).select(
            "window_end",
            # Envelopes from other tools have no page ID. Hash the file path and content for a deterministic order.
            F.coalesce(
                "page_id", F.xxhash64("_metadata.file_path", F.to_json("patents"))
            ).alias("page_id"),
            "body",
            F.col("patents").alias("enclosed"),
        )
        documents = F.coalesce("enclosed", "patents").alias("patents")
        return parse_replies(pages, document_type).select(
            "window_end", "page_id", documents
        )

    def require_complete(
        self, window_end: date | None = None, run_date: date | None = None
    ) -> None:
        """Raise IncompleteBatch if any run's document count differs from the total its envelopes report."""
        self.require_complete_in([self.folder(window_end, run_date)])

    def require_complete_in(self, paths: Iterable[str]) -> None:
        """Like `require_complete`, but check several partitions in one scan. Fetch records always pass."""
        schema = f"patents array<struct<patent_number string>>, total_patent_count bigint, {_PARTITION_SCHEMA}"
        run_counts = (
            self._read(schema, *paths)
            .groupBy("window_end", "run_date")
            .agg(
                F.sum(document_count()).alias("landed"),
                F.max("total_patent_count").alias("announced"),
            )
        )
        if mismatch := run_counts.filter(F.col("landed") != F.col("announced")).first():
            path = self.folder(mismatch.window_end, mismatch.run_date)
            raise IncompleteBatch(
                f"{path} holds {mismatch.landed} of {mismatch.announced} documents"
            )
