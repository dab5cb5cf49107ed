"""Read and write JSON exports. Each write overwrites the previous export."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantmill.sources import files
from grantmill.sources.replies import JSON_WRITE_OPTIONS, JSON_READ_OPTIONS

_SCHEMA_FILE = "_schema.json"


def export_json(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines with a sidecar schema file, fully overwriting any previous export.

    Raises FileExistsError if `path` contains files but is not an export, so a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    if files.glob_last_path(spark, f"{path}/[^_.]*") and not files.exists(
        spark, f"{path}/{_SCHEMA_FILE}"
    ):
        raise FileExistsError(f"{path} holds files that are not an export")
    df.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(path)
    files.create_text_file_atomically(spark, f"{path}/{_SCHEMA_FILE}", df.schema.json())


def read_export(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read an export using its saved schema, or a narrower `schema` if provided."""
    schema = schema or StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    return (
        spark.read.schema(schema)
        .options(**JSON_READ_OPTIONS, mode="FAILFAST")
        .json(path)
    )
