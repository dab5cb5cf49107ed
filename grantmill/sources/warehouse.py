"""Versioned Parquet tables that follow the write-audit-publish pattern.

`stage` writes rows to a new directory that is invisible to readers. `publish` adds a small JSON manifest to
``_versions/`` listing the directories of every table. Readers use the latest manifest, so multi-table updates are
atomic, and a job that stops or fails validation leaves the published tables unchanged.

Nothing is overwritten or deleted; `unused_folders` lists what can be cleaned up. If two jobs publish concurrently,
the second fails, provided the file system has atomic renames, as HDFS does. Otherwise, run one job at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantmill.session import run_concurrently
from grantmill.sources import files


class ConcurrentPublish(RuntimeError):
    """Another job published after this warehouse was opened. Reopen the warehouse and retry the job."""


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files, relative to the warehouse root, that holds some or all rows of a table.

    Its keys all hash to one `bucket` out of `buckets`. If a key can appear in several parts, `fold` is the
    merge-on-read query over ``{rows}`` that reduces them to one row per key.
    """

    folder: str
    rows: int
    schema: str
    bucket: int = 0
    buckets: int = 1
    fold: str | None = None

    @property
    def write(self) -> str:
        """The directory shared by all buckets staged in the same write."""
        return self.folder.partition("/bucket=")[0]


class Warehouse:
    """A snapshot of the tables under `root` taken when opened, plus anything this instance has published since.

    `initial` maps table names to external seed data. It is read in place until the table is first published, which
    avoids an upfront copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._initial = dict(initial or {})
        self._state = {"version": 0, "tables": {}, "marks": {}}
        if latest_manifest_path := files.glob_last_path(
            spark, f"{root}/_versions/*.json"
        ):
            self._state = json.loads(files.read_text(spark, latest_manifest_path))

    @property
    def version(self) -> int:
        """The snapshot version, incremented on every publish."""
        return self._state["version"]

    def has(self, name: str) -> bool:
        """Return whether the table has been published or has seed data."""
        return name in self._state["tables"] or name in self._initial

    def read(self, name: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the current rows of a table, optionally limited to the given `parts`."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name!r}")
        if name not in self._state["tables"]:
            return self._initial[name]
        if parts == []:
            return self.scan(self.parts(name)[-1:]).limit(0)
        return self.scan(parts or self.parts(name))

    def parts(self, name: str) -> list[Part]:
        """Return the published parts of a table, oldest first."""
        return [Part(**part) for part in self._state["tables"].get(name, [])]

    def path(self, part: Part) -> str:
        """Return the full path of a part's directory."""
        return f"{self.root}/{part.folder}"

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read staged or published parts of one table, applying the merge query if they span several writes."""
        df = self.spark.read.schema(parts[-1].schema).parquet(*map(self.path, parts))
        needs_merge = parts[-1].fold and len({part.write for part in parts}) > 1
        return self.spark.sql(parts[-1].fold, rows=df) if needs_merge else df

    def mark(self, name: str) -> int | str | None:
        """Return the progress marker that a job published with its tables, if any."""
        return self._state["marks"].get(name)

    def unused_folders(self) -> list[str]:
        """List the directories of published tables that hold only old versions or unpublished writes.

        They can be archived or deleted whenever no job has the warehouse open.
        """
        referenced_folders = {
            part.write for name in self._state["tables"] for part in self.parts(name)
        }
        existing_folders = [
            f"{name}/{folder}"
            for name in self._state["tables"]
            for folder in files.glob_names(self.spark, f"{self.root}/{name}/*")
        ]
        return [
            f"{self.root}/{folder}"
            for folder in existing_folders
            if folder not in referenced_folders
        ]

    def stage(self, name: str, df: DataFrame, *partition_cols: str) -> Part:
        """Write rows for a table, partitioned by `partition_cols`, without making them visible to readers."""
        folder = f"{name}/{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy(*partition_cols).options(
            **files.NO_SUCCESS_FILE
        ).parquet(f"{self.root}/{folder}")
        return Part(folder, observation.get["rows"], df.schema.toNullable().toDDL())

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, list[Part]]:
        """Stage the full contents of several tables concurrently."""
        parts = run_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )
        return {name: [part] for name, part in zip(tables, parts)}

    def publish(
        self,
        tables: Mapping[str, Sequence[Part]],
        markers: Mapping[str, int | str] | None = None,
    ) -> None:
        """Atomically replace the contents of the given tables with these parts. Other tables are unchanged."""
        updated_tables = {
            name: [asdict(part) for part in parts] for name, parts in tables.items()
        }
        state = {
            "version": self._state["version"] + 1,
            "tables": {**self._state["tables"], **updated_tables},
            "marks": {**self._state["marks"], **(markers or {})},
        }
        try:
            files.create_text_file_atomically(
                self.spark,
                f"{self.root}/_versions/{state['version']:012d}.json",
                json.dumps(state),
            )
        except FileExistsError as error:
            raise ConcurrentPublish(
                f"{self.root} already has version {state['version']}"
            ) from error
        self._state = state

    def append(self, name: str, df: DataFrame, widen: bool = False) -> None:
        """Append rows to a table and publish it. Columns are matched by name, and all are required.

        `widen` enables schema evolution: columns missing on either side are null. Existing files are not rewritten.
        """
        parts = self.parts(name)
        if self.has(name):
            existing_df = self.read(name)
            if widen:
                df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
                existing_df = existing_df.unionByName(
                    df.drop(*existing_df.columns).limit(0), allowMissingColumns=True
                )
            if schema_diff := set(existing_df.dtypes) ^ set(df.dtypes):
                raise ValueError(
                    f"the rows do not fit table {name}: {sorted(schema_diff)}"
                )
            if not parts:
                df = existing_df.unionByName(df)
        self.publish({name: [*parts, self.stage(name, df)]})
