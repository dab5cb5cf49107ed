"""Tests for text UDFs that run in the executors' Python workers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from grantmill.llm.kneser_ney import LanguageModels
from grantmill.llm.runtime import text_udf
from tests.llm.support import documents
from tests.support import assert_rows


def test_text_udf_receives_aligned_slices_of_all_input_columns(spark):
    df = documents(spark, [(doc_id, "x" * 10) for doc_id in range(6)]).coalesce(1)
    slice_sum_udf = text_udf(
        spark,
        lambda texts, ids: pa.repeat(pc.sum(ids), len(texts)),
        "long",
        slice_bytes=20,
    )
    assert_rows(
        df.select(slice_sum_udf("text", F.col("doc_id"))),
        [(1,), (1,), (5,), (5,), (9,), (9,)],
    )


def test_invalid_utf8_is_replaced_before_text_udf_runs(spark):
    # Synthetic text with an intentionally invalid UTF-8 byte.
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert_rows(
        df.select(text_udf(spark, lambda texts: texts, "string")("text")),
        [("a\ufffdb",)],
    )


def test_scoring_shares_python_worker_with_other_text_udfs(spark, capsys):
    df = documents(spark, [(1, "one text", "en")])
    with_length_df = df.withColumn(
        "bytes", text_udf(spark, lambda texts: pc.binary_length(texts), "int")("text")
    )
    LanguageModels.fit(df, order=2).with_log_probability(with_length_df).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
