"""Audits of the released documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.functions.counts import most_frequent
from grantmill.functions.lists import select_element_fields, first_value
from grantmill.functions.values import short_form, whole_number
from grantmill.operators.releases import deduplicate_releases, get_latest_patents
from grantmill.schemas import (
    ALL_FIELDS,
    ASSIGNEE,
    CPC,
    INVENTOR,
    CHILD_LIST_BY_FIELD,
    Table,
)
from grantmill.session import create_literal_df

# Fields that should be consistent across all mentions of an entity ID.
IDENTIFYING_FIELDS = {
    INVENTOR: ("first_name", "last_name", "location_id"),
    ASSIGNEE: ("organization", "type", "location_id"),
    CPC: ("section_id",),
}


def field_profile(releases_df: DataFrame) -> DataFrame:
    """Profile each of the 52 fields: total, null, blank and distinct value counts, and maximum length."""
    stack_args = [
        (
            f"'{field}', {CHILD_LIST_BY_FIELD[field].name}.{field}"
            if field in CHILD_LIST_BY_FIELD
            else f"'{field}', array({field})"
        )
        for field in ALL_FIELDS
    ]
    values_df = (
        releases_df.drop("released_at")
        .dropDuplicates(["doc_seq"])
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, field_values)"
        )
        .select("field", F.explode("field_values").alias("value"))
    )
    value_counts_df = values_df.groupBy(
        "field",
        short_form("value").alias("value"),
        F.length("value").alias("length"),
        (F.trim("value") == "").alias("blank"),
    ).count()
    profile_df = value_counts_df.groupBy("field").agg(
        F.sum("count").alias("n_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_null"),
        F.sum(F.when(F.col("blank"), F.col("count"))).alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max("length").alias("max_length"),
    )
    fields_df = create_literal_df(
        releases_df.sparkSession,
        [{"field": field} for field in ALL_FIELDS],
        "field string",
    )
    return fields_df.join(profile_df, "field", "left").fillna(
        0, ["n_values", "n_null", "n_blank", "n_distinct"]
    )


def entity_conflicts(releases_df: DataFrame) -> DataFrame:
    """Return each entity ID and identifying field that has conflicting values, with the most frequent value."""
    child_arrays = [
        select_element_fields(table.children, table.key, *fields).alias(table.name)
        for table, fields in IDENTIFYING_FIELDS.items()
    ]
    stack_args = [
        f"'{table.name}', '{field}', {table.name}.{table.key}, {table.name}.{field}"
        for table, fields in IDENTIFYING_FIELDS.items()
        for field in fields
    ]
    mentions_df = (
        deduplicate_releases(releases_df, *child_arrays)
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (entity_type, field, entity_id, value)"
        )
        .select("entity_type", "field", F.inline(F.arrays_zip("entity_id", "value")))
        .dropna()
    )
    group_keys = ["entity_type", "entity_id", "field"]
    fields = (
        mentions_df.groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.sum("count").alias("mentions"),
            most_frequent("value", "count").alias("top_value"),
            F.max("count").alias("top_mentions"),
        )
    )
    return fields.filter(F.col("n_values") > 1)


def first_child_audit(releases_df: DataFrame) -> DataFrame:
    """Return patents whose first listed inventor or assignee is not the one with the lowest sequence number."""

    def build_role_struct(table: Table) -> Column:
        def build_candidate(child: Column, position: Column) -> Column:
            rank = whole_number(child["sequence"])
            entry = F.struct(
                rank.alias("rank"), position.alias("position"), child["id"].alias("id")
            )
            return F.when(rank.isNotNull() & child["id"].isNotNull(), entry)

        return F.struct(
            F.lit(table.name).alias("role"),
            first_value(table.children, "id").alias("listed_id"),
            F.array_min(
                F.transform(
                    select_element_fields(table.children, "id", "sequence"),
                    build_candidate,
                )
            ).alias("ranked"),
        )

    patents_df = get_latest_patents(
        releases_df,
        F.array(build_role_struct(INVENTOR), build_role_struct(ASSIGNEE)).alias(
            "verdicts"
        ),
    )
    roles_df = patents_df.select("patent_number", F.inline("verdicts")).selectExpr(
        "patent_number",
        "role",
        "listed_id",
        "ranked.id AS ranked_id",
        "ranked.position AS ranked_position",
    )
    return roles_df.filter(
        "ranked_id IS NOT NULL AND listed_id IS DISTINCT FROM ranked_id"
    )
