"""Extract documents matching a spec from a releases table or a search service, and land them as JSON."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.audits.deliveries import page_completeness
from grantmill.functions.quarters import quarter_end, quarter_start
from grantmill.functions.values import real_day
from grantmill.operators.paging import Pagination
from grantmill.operators.releases import get_latest_patents
from grantmill.operators.skew import salted_join
from grantmill.operators.specs import DEFAULT_PER_PAGE, InvalidSpecError, Spec
from grantmill.schemas import ALL_FIELDS
from grantmill.session import create_literal_df
from grantmill.sources import files
from grantmill.sources.landing import IncompleteBatch, Landing
from grantmill.sources.replies import get_latest_attempts
from grantmill.sources.service import Service

logger = logging.getLogger(__name__)


def extract_window(
    releases: DataFrame,
    spec: Spec,
    start: date,
    end: date,
    landing: Landing,
    run_date: date | None = None,
) -> date:
    """Land the releases matching the spec from `start` (inclusive) to `end` (exclusive), and return the run date.

    A window with no documents lands one empty envelope. For readers, this run supersedes earlier runs of the same
    spec and window. Raises IncompleteBatch if any selected document is missing from the landed files.
    """
    if start >= end:
        raise ValueError(f"the window from {start} to {end} is empty")
    run_date = run_date or date.today()
    selected_df = releases.filter(spec.matches(start, end)).withColumn(
        "window_end", F.lit(end)
    )
    is_quarter = (
        start.day == end.day == start.month % 3 == end.month % 3 == 1
        and (end - start).days < 100
    )
    custom_start = None if is_quarter else start
    _land_selected(
        selected_df,
        spec,
        landing,
        run_date,
        whole=True,
        windows=[end],
        odd_start=custom_start,
    )
    return run_date


def extract_all_quarters(
    releases: DataFrame, spec: Spec, landing: Landing, run_date: date | None = None
) -> date:
    """Land every quarter that has a matching release, superseding all earlier runs of the spec.

    Each document is matched against the window of its own grant date, which avoids one source scan per quarter.
    Returns the run date.
    """
    run_date = run_date or date.today()
    previous_windows = [
        run.window_end
        for run in landing.extractions()
        if run.spec == _compute_spec_digest(spec)
    ]
    _land_selected(
        _select_by_quarter(releases, spec),
        spec,
        landing,
        run_date,
        whole=True,
        windows=previous_windows,
    )
    return run_date


def extract_late_releases(
    releases: DataFrame,
    spec: Spec,
    landing: Landing,
    since: date | None = None,
    run_date: date | None = None,
) -> date:
    """Backfill late-arriving releases that match the spec into the windows of their grant dates.

    These arrived after their window ended, so a quarterly extraction, which queries only its own quarter, misses
    them. This job lands those released on or after `since` (all by default), skipping any already landed; the next
    `load_pending` then merges the affected windows. Returns the run date. Raises FileExistsError rather than
    overwriting another run with the same run date.
    """
    run_date = run_date or date.today()
    release_date = F.col("released_at").cast("date")
    if landing.has(run_date=run_date):
        raise FileExistsError(
            f"{landing.root} already holds a run of {run_date}; give another run date"
        )
    late_df = releases.filter(release_date >= quarter_end(real_day("patent_date")))
    selected_df = _select_by_quarter(
        late_df.filter(release_date >= since) if since else late_df, spec
    )
    missing_df = salted_join(
        selected_df,
        landing.extracted_releases(_compute_spec_digest(spec)),
        ["doc_seq"],
        "left_anti",
    )
    _land_selected(missing_df, spec, landing, run_date, whole=False)
    return run_date


def fetch_window(
    client: Service,
    spec: Spec,
    start: date,
    end: date,
    landing: Landing,
    run_date: date | None = None,
) -> None:
    """Fetch a window from a search service and land the latest attempt for each page unchanged.

    Raises IncompleteBatch and lands nothing if the pages do not add up to the total reported by the service.
    """
    attempts_df = client.fetch_window(spec, start, end, run_date)
    completeness = page_completeness(attempts_df).first()
    if completeness.expected is None:
        raise IncompleteBatch("the service did not send a first page with a total")
    if not completeness.complete:
        raise IncompleteBatch(
            f"the service sent {completeness.received} of {completeness.expected} documents"
        )
    landing.land(get_latest_attempts(attempts_df))


def _compute_spec_digest(spec: Spec, odd_start: date | None = None) -> str:
    """Return a digest shared by runs that select the same documents in a window.

    For a window that is not a calendar quarter, pass its start date as `odd_start`.
    """
    return hashlib.sha256(
        json.dumps([spec.condition, str(odd_start)], sort_keys=True).encode()
    ).hexdigest()[:16]


def _select_by_quarter(releases: DataFrame, spec: Spec) -> DataFrame:
    patent_date = real_day("patent_date")
    selected_df = releases.filter(
        patent_date.isNotNull()
        & spec.matches(quarter_start(patent_date), quarter_end(patent_date))
    )
    return selected_df.withColumn("window_end", quarter_end(patent_date))


def _land_selected(
    selected_df: DataFrame,
    spec: Spec,
    landing: Landing,
    run_date: date,
    whole: bool,
    windows: Sequence[date] = (),
    odd_start: date | None = None,
) -> None:
    """Land releases partitioned by `window_end`, in release order, and verify that the files are complete.

    Any window in `windows` with no releases gets an empty envelope. Page ids also increase with the run date, so
    the loader keeps the latest copy.
    """
    files.make_folder(landing.spark, landing.root)
    pagination = Pagination(
        selected_df.selectExpr(
            "doc_seq", "string(window_end) AS reply", "doc_seq AS sort_key"
        ).distinct()
    )
    partition_columns = [
        F.col("reply").cast("date").alias("window_end"),
        F.lit(run_date).alias("run_date"),
    ]
    manifest_df = pagination.numbered.select(*partition_columns, "doc_seq")
    logger.info(
        "selected %d documents in %d windows",
        sum(pagination.sizes.values()),
        len(pagination.sizes),
    )
    nonempty_windows = set(map(date.fromisoformat, pagination.sizes))
    empty_partitions = [
        {"window_end": end, "run_date": run_date}
        for end in set(windows) - nonempty_windows
    ]
    empty_partitions_df = create_literal_df(
        landing.spark, empty_partitions, "window_end date, run_date date"
    )
    landing.note_extraction(
        _compute_spec_digest(spec, odd_start),
        whole,
        manifest_df.unionByName(empty_partitions_df, allowMissingColumns=True),
    )
    if empty_partitions:
        empty_envelope_exprs = [
            "CAST(array() AS array<string>) AS patents",
            "0 AS count",
            "0 AS total_patent_count",
        ]
        landing.land(empty_partitions_df.selectExpr("*", *empty_envelope_exprs))
    if nonempty_windows:
        landing.land(
            pagination.envelopes(selected_df, spec.fields, spec.per_page).select(
                *partition_columns,
                "patents",
                "count",
                "total_patent_count",
                (int(f"{run_date:%Y%m%d}") * 10**10 + F.col("page_no")).alias(
                    "page_id"
                ),
            )
        )
    if empty_partitions or nonempty_windows:
        landing.require_complete_in(
            landing.folder(end, run_date) for end in nonempty_windows.union(windows)
        )


def write_catalogue(
    releases: DataFrame, folder: str, per_page: int = DEFAULT_PER_PAGE
) -> None:
    """Write the latest copy of every patent to a new folder as numbered JSON envelopes, ordered by patent number."""
    latest_df = get_latest_patents(releases, "doc_seq").selectExpr(
        "doc_seq", "'all' AS reply", "patent_number AS sort_key"
    )
    pages_df = (
        Pagination(latest_df).envelopes(releases, ALL_FIELDS, per_page).drop("reply")
    )
    pages_df.write.option("ignoreNullFields", "false").json(folder)


def validate_specs(specs_df: DataFrame) -> tuple[dict[str, Spec], dict[str, str]]:
    """Parse a small table of `spec_name` and `spec_json` into valid specs and error messages, both keyed by name."""
    valid_specs, errors = {}, {}
    for name, text in specs_df.select("spec_name", "spec_json").collect():
        try:
            valid_specs[name] = Spec.from_json(text)
        except InvalidSpecError as error:
            errors[name] = str(error)
    return valid_specs, errors


def match_specs(
    releases: DataFrame, specs: dict[str, Spec], start: date, end: date
) -> DataFrame:
    """Return one row per spec and matching release, evaluating all specs in a single scan."""
    names = [F.when(spec.matches(start, end), name) for name, spec in specs.items()]
    matched_names = F.array_compact(F.array(*names).cast("array<string>"))
    return releases.select(
        F.explode(matched_names).alias("spec_name"), "doc_seq", "patent_number"
    ).distinct()
