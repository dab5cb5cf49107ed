"""Test helpers for building synthetic corpora and querying the corpus tables with DuckDB."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantmill.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def prose(seed, length, syllables=SYLLABLES):
    """Generate a text of `length` synthetic words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


def replace_random_words(text, seed, num_replacements):
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_df_from_tuples(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(2)


def documents(spark, rows):
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    return create_df_from_tuples(spark, rows, "documents")


def add_conflicting_columns(df, column_names):
    """Add columns with the given space-separated names, plus a map column that cannot be compared or hashed."""
    extra_columns = {name: F.lit("mine") for name in column_names.split()}
    return df.withColumns(
        {**extra_columns, "a.map": F.create_map(F.lit("key"), F.lit(1.5))}
    )


def select(data_dir, statement):
    """Run a DuckDB statement against the corpus tables and return its rows."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, "labels"):
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection.sql(statement).fetchall()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two   spaces  \n\nand lines\n\nand lines\n",
    "no break ▁mark \x00 <s> </s>",
    "ÉCOLE école İstanbul K 漢字と仮名 🙂🙂",
    "a" * 3_000,
    prose("long", 30_000),
]
