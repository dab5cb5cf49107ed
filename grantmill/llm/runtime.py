"""Spark runtime helpers for the corpus operators, such as shipping code to executors and reducing disk usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.llm.arrays import SLICE_BYTES, slices_by_bytes
from grantmill.scratch import new_path
from grantmill.session import unless_set
from grantmill.sources import files

_PACKAGE = Path(__file__).parents[1]
_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, unless it was submitted as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    fs, zip_path = files.resolve_hadoop_path(spark, f"{new_path(spark, 'library')}.zip")
    stream = fs.create(zip_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(fs.makeQualified(zip_path).toString())
    _applications_with_library.add(sc.applicationId)


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write, unless already set."""
    return unless_set(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


def text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays, the first of which contains text.

    `func` receives about `slice_bytes` of text per call, which keeps memory usage low regardless of the session's
    batch size. Multiple such UDFs on the same text column share a Python worker, and the text is transferred once.
    """
    ship_library(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slices_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*[column[row_slice] for column in columns]) for row_slice in slices]
        )

    return lambda text, *other_columns: apply_in_slices(
        F.make_valid_utf8(text), *other_columns
    )


def unpack_row_struct(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct into columns and append `extra_columns`, replacing fields of the same name in place.

    Operators nest the caller's columns in this struct to avoid name collisions with their internal columns.
    """
    row = F.col("row")
    for name, column in extra_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
