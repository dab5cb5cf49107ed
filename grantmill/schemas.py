"""Schemas for patent documents and the four flat tables they are loaded into.

All schemas are explicit. Schema inference would require an extra pass over the data, and gives the wrong types for
a batch in which an array is empty in every record.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, StringType, StructField, StructType


@dataclass(frozen=True)
class ChildList:
    """A nested array of records in a document. All fields start with `prefix`; `columns` holds the unprefixed names."""

    name: str
    prefix: str
    columns: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(self.prefix + column for column in self.columns)

    def path(self, column: str) -> str:
        """Return the nested field path that selects `column` from every element as an array."""
        return f"{self.name}.{self.prefix}{column}"


# The 52 leaf fields of a document, using the source field names. All values are strings.
PATENT_FIELDS = (
    "patent_abstract",
    "patent_average_processing_time",
    "patent_date",
    "patent_kind",
    "patent_num_cited_by_us_patents",
    "patent_num_claims",
    "patent_num_combined_citations",
    "patent_num_foreign_citations",
    "patent_num_us_application_citations",
    "patent_num_us_patent_citations",
    "patent_number",
    "patent_processing_time",
    "patent_title",
    "patent_type",
    "patent_year",
)
ASSIGNEES = ChildList(
    "assignees",
    "assignee_",
    (
        "city",
        "country",
        "county",
        "first_name",
        "id",
        "last_name",
        "latitude",
        "location_id",
        "longitude",
        "organization",
        "sequence",
        "state",
        "state_fips",
        "total_num_inventors",
        "total_num_patents",
        "type",
    ),
)
INVENTORS = ChildList(
    "inventors",
    "inventor_",
    (
        "city",
        "country",
        "county",
        "county_fips",
        "first_name",
        "id",
        "last_name",
        "latitude",
        "location_id",
        "longitude",
        "sequence",
        "state",
        "state_fips",
        "total_num_patents",
    ),
)
CPCS = ChildList("cpcs", "cpc_", ("category", "group_id", "section_id"))
IPCS = ChildList("ipcs", "ipc_", ("section", "class"))
USPCS = ChildList("uspcs", "uspc_", ("mainclass_id", "mainclass_title"))

CHILD_LISTS = (ASSIGNEES, INVENTORS, CPCS, IPCS, USPCS)
CHILD_LIST_BY_FIELD = {
    field: child_list for child_list in CHILD_LISTS for field in child_list.fields
}
ALL_FIELDS = PATENT_FIELDS + tuple(CHILD_LIST_BY_FIELD)

# Foreign key columns in the patent table that reference its first child records, mapped to their source fields.
FIRST_CHILD_KEYS = {
    "assignee_0_id": "assignee_id",
    "inventor_0_id": "inventor_id",
    "cpc_0_group_id": "cpc_group_id",
}

# Row lineage columns, ordered so that newer rows sort higher. A batch row has its window, its page, the document's
# position on the page and, for a child record, its array index. A row carried over from an existing table has only
# `row_id`, so it sorts before every batch row.
LINEAGE_COLUMNS = {
    "window_end": "date",
    "row_id": "bigint",
    "page_id": "bigint",
    "position": "int",
    "item": "int",
}


def string_struct(names: Iterable[str]) -> StructType:
    """Build a struct of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in names])


def document_schema(fields: Iterable[str] = ALL_FIELDS) -> StructType:
    """Build the document schema pruned to the given leaf fields. Arrays with no selected fields are omitted."""
    requested_fields = set(fields)
    if unknown := requested_fields.difference(ALL_FIELDS):
        raise ValueError(f"documents have no field {', '.join(sorted(unknown))}")
    schema = string_struct(
        field for field in PATENT_FIELDS if field in requested_fields
    )
    for child_list in CHILD_LISTS:
        if selected_fields := [
            field for field in child_list.fields if field in requested_fields
        ]:
            schema.add(child_list.name, ArrayType(string_struct(selected_fields)))
    return schema


@dataclass(frozen=True)
class Table:
    """A flat target table.

    Non-null values of `key` are unique in the published table, and `label` is the column that best describes a row.
    A table built from `children` is deduplicated on `batch_key` within each batch.
    """

    name: str
    key: str
    label: str
    children: ChildList | None = None
    batch_key: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.children.columns
            if self.children
            else (*PATENT_FIELDS, *FIRST_CHILD_KEYS)
        )

    @property
    def fields(self) -> tuple[str, ...]:
        """The document fields required to populate the table."""
        return (
            self.children.fields
            if self.children
            else (*PATENT_FIELDS, *FIRST_CHILD_KEYS.values())
        )

    @property
    def pointer(self) -> str:
        """The foreign key column in the patent table that references this table."""
        return f"{self.name}_0_{self.key}"


PATENT = Table("patent", "patent_number", "patent_title")
INVENTOR = Table("inventor", "id", "last_name", INVENTORS, ("id",))
ASSIGNEE = Table("assignee", "id", "organization", ASSIGNEES, ("id",))
# The table key is a subset of the batch key, so a group that appears in two sections keeps only the later row.
CPC = Table("cpc", "group_id", "section_id", CPCS, ("group_id", "section_id"))

ENTITY_TABLES = (INVENTOR, ASSIGNEE, CPC)
TABLES = (PATENT, *ENTITY_TABLES)
LOADED_FIELDS = tuple(
    dict.fromkeys(field for table in TABLES for field in table.fields)
)
