"""Parse records from the API responses of a CKAN open-data portal.

A *pull* is a request for one resource. Its records come from the paginated API, falling back to the
resource's downloadable file. `pulls` and `pages` have the schemas `PORTAL_PULLS` and
`PORTAL_PAGES`; they are either recorded or fetched by `portal_client`. Records are returned as rows
of `pull_id`, `record_no` (1-based) and `record`, a marked JSON object (see `json_text`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import bind, with_columns_once
from geoevents.functions.json_text import (
    elements,
    null_if_falsy,
    is_true,
    members,
    object_or_empty,
    parse_json,
    plain_text,
)
from geoevents.functions.text import strip, url_file_name
from geoevents.operators.keys import with_prefix_sums
from geoevents.profiles import RECORD_FIELDS
from geoevents.sources.documents import detected_format, parse_document
from geoevents.workspace import materialize

DEFAULT_PAGE_SIZE = 1_000
# The row limit used when `max_rows` is null, and a sentinel limit that no resource reaches.
DEFAULT_MAX_ROWS = 2_000_000
UNLIMITED_ROWS = 2**62

# Block sizes for the prefix sums that number a pull's records. Blocks are processed in parallel.
RECORDS_PER_BLOCK = 100_000
FILE_PIECES_PER_BLOCK = 16


@dataclass(frozen=True)
class PortalScan:
    """The result of a scan: the `records`, and any `problems` (`pull_id`, `problem`, `detail`).

    `answered` holds the `pull_id` of each pull with at least one record. Like `problems`, it is derived
    from per-page or per-file counts, so reading it does not shuffle any records.
    """

    records: DataFrame
    problems: DataFrame
    answered: DataFrame


@dataclass(frozen=True)
class ReplayPortalClient:
    """A drop-in replacement for `PortalClient` that replays each resource's latest recorded responses."""

    pulls: DataFrame
    pages: DataFrame

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        return self._answers_to(requests, self.pages)

    def with_files(self, requests: DataFrame, whole: bool = True) -> DataFrame:
        """Add the recorded metadata and file content. Files are never chunked, regardless of `whole`."""
        files = self.pulls.select("pull_id", "show_status", "show_body", "file_content")
        return requests.join(self._answers_to(requests, files), "pull_id", "left")

    def _answers_to(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        latest_recordings = self.pulls.groupBy("resource_id").agg(
            F.max("pull_id").alias("recording")
        )
        matched_requests = requests.join(latest_recordings, "resource_id").select(
            "pull_id", "recording"
        )
        recorded_responses = responses.withColumnRenamed("pull_id", "recording")
        return matched_requests.join(recorded_responses, "recording").drop("recording")


def extract_record_fields(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Expand `record` into columns for the raw fields (upper case on the portal) and any `extra_fields`."""
    json_keys = {
        **{name: name for name in extra_fields},
        **{name: name.upper() for name in RECORD_FIELDS},
    }
    fields = {name: plain_text(F.col("record")[key]) for name, key in json_keys.items()}
    parsed_df = with_columns_once(records, record=members(F.col("record")))
    return parsed_df.withColumns(fields).drop("record")


def parse_api_result(status: Column, body: Column) -> Column:
    """Return the members of a response's `result`, or null unless both status and body report success."""

    def extract_result(response: Column) -> Column:
        return F.when(is_true(response["success"]), members(response["result"]))

    return F.when(status < 400, bind(members(parse_json(body)), extract_result))


def with_metadata(pulls: DataFrame) -> DataFrame:
    """Add the `result` of each pull's metadata call and the file's download `url`, if any."""
    metadata_df = with_columns_once(
        pulls, result=parse_api_result(F.col("show_status"), F.col("show_body"))
    )
    return with_columns_once(
        metadata_df, url=bind(null_if_falsy(F.col("result")["url"]), plain_text)
    )


def parse_pull_options() -> dict[str, Column]:
    """Return columns for a pull's row limit (`cap`) and its FIELD=VALUE filters as a map (`conditions`).

    Entries are split on the first '=' and stripped. If a field is repeated, its last value is used.
    """

    def add_condition(conditions: Column, entry: Column) -> Column:
        field, value = (strip(F.split(entry, "=", 2)[index]) for index in (0, 1))
        other_conditions = F.map_filter(conditions, lambda key, _: key != field)
        return F.map_concat(other_conditions, F.create_map(field, value))

    entries = F.filter(
        F.coalesce("filters", F.array()), lambda entry: entry.contains("=")
    )
    return {
        "cap": F.coalesce("max_rows", F.lit(DEFAULT_MAX_ROWS)),
        "conditions": F.aggregate(
            entries, F.create_map().cast("map<string,string>"), add_condition
        ),
    }


def find_malformed_filters(pulls: DataFrame) -> DataFrame:
    """Return an 'ignored_filter' problem row for each filter entry without an '='."""
    entries = pulls.select("pull_id", F.explode("filters").alias("entry"))
    return _to_problem_rows(
        entries.filter("NOT contains(entry, '=')"),
        F.lit("ignored_filter"),
        F.col("entry"),
    )


def scan_pages(pages: DataFrame, pulls: DataFrame | None = None) -> PortalScan:
    """Read the records of each pull up to its first failed or empty page.

    If `pulls` is given, only their pages are read, and their filters and row limits are applied. A page
    that fails before the limit is reached is reported as 'failed_page', with its offset. A pull with
    more records than its limit is reported as 'cut_at_cap'.
    """
    distinct_pages = pages.select(
        "pull_id", "page_offset", "http_status", "page_body"
    ).distinct()
    if pulls is None:
        no_conditions = F.create_map().cast("map<string,string>")
        pages_with_options = distinct_pages.withColumns(
            {"cap": F.lit(UNLIMITED_ROWS), "conditions": no_conditions}
        )
    else:
        pull_options = pulls.withColumns(parse_pull_options()).select(
            "pull_id", "cap", "conditions"
        )
        pages_with_options = distinct_pages.join(pull_options, "pull_id")
    results = with_columns_once(
        pages_with_options,
        result=parse_api_result(F.col("http_status"), F.col("page_body")),
    )
    pages_with_records = with_columns_once(
        results, listed=elements(F.col("result")["records"])
    )
    parsed_pages = materialize(
        pages_with_records.select(
            "pull_id",
            "page_offset",
            "cap",
            F.col("result").isNull().alias("failed"),
            (F.size("listed") == 0).alias("ends"),
            _apply_filters(F.transform("listed", object_or_empty)).alias("records"),
        )
    )
    pages_in_range = with_prefix_sums(
        _with_record_count(parsed_pages),
        "pull_id",
        "page_offset",
        RECORDS_PER_BLOCK,
        earlier_records=F.col("record_count"),
        earlier_ends=F.col("ends").cast("int"),
    ).filter("earlier_ends = 0 AND earlier_records <= cap")
    failed_before_cap = F.expr("failed AND earlier_records < cap")
    problems = _find_failed_or_truncated(
        pages_in_range, failed_before_cap, "failed_page", F.col("page_offset")
    )
    return PortalScan(
        _number_records(pages_in_range), problems, _get_nonempty_pulls(pages_in_range)
    )


def scan_downloads(pulls: DataFrame) -> PortalScan:
    """Read the records of each pull's file, applying its filters and row limit and adding `file_name`.

    A pull without a usable file is reported as 'no_file', with the reason, and one with more records than
    its limit as 'cut_at_cap'. A file may be split into several documents, ordered by a `place` column.
    """
    url = F.col("url")
    downloads = with_columns_once(
        with_metadata(pulls), file_name=url_file_name(url), **parse_pull_options()
    )
    document = parse_document(
        F.col("file_content"), detected_format(F.col("file_name")), F.lit(",")
    )
    parsed_df = with_columns_once(downloads, parsed=F.when(url.isNotNull(), document))
    files = materialize(
        parsed_df.select(
            "pull_id",
            "file_name",
            "cap",
            *(["place"] if "place" in pulls.columns else []),
            _apply_filters(F.col("parsed.records")).alias("records"),
            F.when(F.col("result").isNull(), "the metadata call failed")
            .when(url.isNull(), "the metadata has no URL")
            .when(F.col("parsed").isNull(), "the file is unreadable")
            .alias("failure"),
        )
    )
    files = _with_record_count(files)
    if "place" in files.columns:
        record_count = F.col("record_count")
        files = with_prefix_sums(
            files,
            "pull_id",
            "place",
            FILE_PIECES_PER_BLOCK,
            earlier_records=record_count,
        )
    else:
        files = files.withColumn("earlier_records", F.lit(0).cast("bigint"))
    failure = F.col("failure")
    problems = _find_failed_or_truncated(files, failure.isNotNull(), "no_file", failure)
    return PortalScan(
        _number_records(files, "file_name"), problems, _get_nonempty_pulls(files)
    )


def find_complete_pulls(page_scan: PortalScan) -> DataFrame:
    """Return the `pull_id` of each pull that has records and no 'failed_page' problem."""
    return page_scan.answered.join(
        page_scan.problems.filter("problem = 'failed_page'"), "pull_id", "left_anti"
    )


def _apply_filters(records: Column) -> Column:
    def matches_all_conditions(record: Column) -> Column:
        def matches_condition(condition: Column) -> Column:
            return bind(members(record)[condition["key"]], plain_text).eqNullSafe(
                condition["value"]
            )

        return F.forall(F.map_entries("conditions"), matches_condition)

    return F.filter(records, matches_all_conditions)


def _with_record_count(batches: DataFrame) -> DataFrame:
    return batches.withColumn("record_count", F.zeroifnull(F.array_size("records")))


def _get_nonempty_pulls(batches: DataFrame) -> DataFrame:
    return batches.filter(
        "earlier_records = 0 AND record_count > 0 AND cap > 0"
    ).select("pull_id")


def _number_records(batches: DataFrame, *extra_columns: str) -> DataFrame:
    exploded_df = batches.select(
        "*", F.posexplode("records").alias("position", "record")
    )
    numbered_df = exploded_df.withColumn(
        "record_no", F.expr("earlier_records + position + 1")
    )
    return numbered_df.filter("record_no <= cap").select(
        "pull_id", "record_no", *extra_columns, "record"
    )


def _find_failed_or_truncated(
    batches: DataFrame, has_failed: Column, failure_type: str, detail: Column
) -> DataFrame:
    """Return a problem row for each batch that failed or contains the first record over the row limit."""
    crosses_cap = F.expr("cap - earlier_records BETWEEN 0 AND record_count - 1")
    problem = F.when(has_failed, failure_type).otherwise("cut_at_cap")
    detail = F.when(has_failed, detail.cast("string")).otherwise(
        F.col("cap").cast("string")
    )
    return _to_problem_rows(batches.filter(has_failed | crosses_cap), problem, detail)


def _to_problem_rows(df: DataFrame, problem: Column, detail: Column) -> DataFrame:
    return df.select("pull_id", problem.alias("problem"), detail.alias("detail"))
