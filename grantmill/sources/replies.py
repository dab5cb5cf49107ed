"""Reading the raw replies of the source: ``{"patents": [...], "count": n, "total_patent_count": n}``."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantmill.operators.dedupe import last_per_key
from grantmill.operators.reshape import explode_list
from grantmill.schemas import ALL_FIELDS, document_schema
from grantmill.scratch import materialize

JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# By default Spark omits null fields and truncates timestamps to milliseconds.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# A JSON key, randomised so that no response can contain it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Matches a key's closing quote followed by a number with a fraction or exponent. The lookbehind excludes escaped
# quotes (after a backslash) and opening quotes (after whitespace, a colon, a comma or a bracket).
_KEY_AND_FLOAT_PATTERN = r'("(?<=[^\\\s:,\[{]")\s*:\s*)(-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][-+]?\d+)?)'
# A looser pre-check that is twice as fast and lets most bodies skip the replacement.
_MAYBE_FLOAT_PATTERN = r":\s*[-0-9]+[.eE]"


def _quote_floats(body: Column) -> Column:
    """Quote float values in the body so that Spark does not reformat them, e.g. 0.00050 as 5.0E-4."""
    return F.when(
        body.rlike(_MAYBE_FLOAT_PATTERN),
        F.regexp_replace(body, _KEY_AND_FLOAT_PATTERN, '$1"$2"'),
    ).otherwise(body)


def _parse_body(body: Column, fields_ddl: str) -> Column:
    """Parse the body in a wrapper with a sentinel right after it. The parser stops at the first complete value, so
    the sentinel is needed to detect trailing content. A body can neither forge it nor reopen the wrapper.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, misfit string"
    )
    return F.from_json(
        wrapped, schema, {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )


def _parse_body_fallback(body: Column, document_type: DataType) -> Column:
    """Parse a body that does not match the schema into a struct of `broken`, `has_patents` and `patents`.

    Parsing as a variant loses only the mistyped values, but rejects duplicate keys. Parsing as a string allows them.
    """

    def build_result(parsed: Column) -> Column:
        variant, json_text = (
            F.get(parsed[dtype][_SENTINEL], 0)["patents"]
            for dtype in ("variant", "string")
        )
        elements = F.transform(
            F.from_json(json_text, "array<string>"),
            lambda x: F.from_json(x, document_type),
        )
        patents = F.coalesce(
            F.try_variant_get(variant, "$", f"array<{document_type.simpleString()}>"),
            elements,
        )
        return F.struct(
            parsed["string"]["misfit"].isNotNull().alias("broken"),
            json_text.isNotNull().alias("has_patents"),
            F.when(~F.schema_of_variant(variant).eqNullSafe("STRING"), patents).alias(
                "patents"
            ),
        )

    parsed_by_type = F.struct(
        *[
            _parse_body(body, f"patents {dtype}").alias(dtype)
            for dtype in ("variant", "string")
        ]
    )
    return F.transform(F.array(parsed_by_type), build_result)[0]


def parse_replies(
    pages: DataFrame, document_type: DataType, fractions_as_text: bool = True
) -> DataFrame:
    """Parse each page's `body`, reading its documents as `document_type`, and add these columns.

    `readable`: the body is exactly one complete JSON object. If false, the next three columns are null.
    `patents`: the documents. Missing fields are null, unknown fields are ignored and numbers are read as strings.
    `stated_count`, `stated_total`: the body's `count` and `total_patent_count`, if they are integers.
    `misshapen`: the body is readable, but its `patents` is neither an array nor null.

    Each body is parsed once. Only those that do not match the schema are reparsed without types, to distinguish
    malformed JSON from a type mismatch; a mistyped value becomes null and the rest of the page is kept. If
    `fractions_as_text` is False, variants parse floats as numbers and lose their original formatting.
    """
    patents_ddl = f"array<{document_type.simpleString()}>"
    body = _quote_floats(F.col("body")) if fractions_as_text else F.col("body")
    typed_body = _parse_body(
        body, f"patents {patents_ddl}, count bigint, total_patent_count bigint"
    )
    matches_schema = F.col("_typed.misfit").isNull()
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would reparse the body.
    parsed = pages.withColumn("_typed", F.explode(F.array(typed_body))).withColumn(
        "_loose",
        F.explode(
            F.array(F.when(~matches_schema, _parse_body_fallback(body, document_type)))
        ),
    )
    response = F.get(f"_typed.{_SENTINEL}", 0)
    fallback_patents = F.col("_loose.patents")
    is_single_value = F.get(f"_typed.{_SENTINEL}", 1)[_SENTINEL]
    readable = F.coalesce(
        is_single_value
        & response.isNotNull()
        & (matches_schema | ~F.col("_loose.broken")),
        F.lit(False),
    )
    return parsed.select(
        *pages.columns,
        readable.alias("readable"),
        F.when(
            readable,
            F.when(matches_schema, response["patents"]).otherwise(fallback_patents),
        ).alias("patents"),
        F.when(readable, response["count"]).alias("stated_count"),
        F.when(readable, response["total_patent_count"]).alias("stated_total"),
        (
            readable
            & ~matches_schema
            & F.col("_loose.has_patents")
            & fallback_patents.isNull()
        ).alias("misshapen"),
    )


def document_count() -> Column:
    """Return the number of documents in a parsed page, including null elements."""
    return F.coalesce(F.array_size("patents"), F.lit(0)).cast("bigint")


def is_usable() -> Column:
    """Return whether a parsed page has HTTP status 200 and a readable body."""
    return F.col("http_status").eqNullSafe(200) & F.col("readable")


def get_latest_attempts(pages: DataFrame) -> DataFrame:
    """Return the latest attempt for each page and run date, whether or not it succeeded.

    Superseded attempts are found from the IDs alone. If they are few enough to broadcast, bodies are not shuffled.
    """
    latest_ids = pages.groupBy("run_date", "window_end", "request_id", "page_no").agg(
        F.max("page_id").alias("page_id")
    )
    superseded_ids = materialize(
        pages.select("page_id").join(latest_ids, "page_id", "left_anti")
    )
    return pages.join(superseded_ids, "page_id", "left_anti")


def get_latest_usable_attempts(pages: DataFrame) -> DataFrame:
    """Return one row per request and page, with `usable` and the payload of its latest usable attempt, if any."""
    payload = [
        F.when(is_usable(), F.col(name)).alias(name)
        for name in ("patents", "stated_count", "stated_total")
    ]
    parsed = parse_replies(pages, document_schema(["patent_number"]))
    attempts = parsed.select(
        "request_id", "page_no", "page_id", is_usable().alias("usable"), *payload
    )
    return last_per_key(attempts, ["request_id", "page_no"], ["usable", "page_id"])


def explode_documents(
    pages: DataFrame,
    fields: Iterable[str] = ALL_FIELDS,
    keep: Sequence[str] = ("window_end", "page_id"),
) -> DataFrame:
    """Explode readable responses to one row per document: the `keep` columns, `position` and the requested fields."""
    return explode_list(parse_replies(pages, document_schema(fields)), "patents", keep)


def read_reply_files(spark: SparkSession, root: str) -> DataFrame:
    """Read responses saved by another tool as ``<root>/<run date>/<window end>/*.json`` into `reply_pages` rows.

    Each file holds one response, optionally pretty-printed, and is treated as a single-page request. IDs increase
    with the run date, so the latest run of a window takes precedence during the load.
    """
    raw_files = spark.read.text(f"{root}/*/*/*.json", wholetext=True).selectExpr(
        "value AS body",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "slice(split(_metadata.file_path, '/'), -3, 3) AS names",
    )
    file_id = "shiftleft(bigint(unix_date(date(names[0]))), 44) + shiftrightunsigned(xxhash64(names), 20)"
    return raw_files.selectExpr(
        f"{file_id} AS page_id",
        f"{file_id} AS request_id",
        "1 AS page_no",
        "date(names[0]) AS run_date",
        "date(names[1]) AS window_end",
        "fetched_at",
        "200 AS http_status",
        "body",
    )
