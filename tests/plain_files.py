"""Files and portal answers read one by one with Python's own parsers, for comparison."""

from __future__ import annotations

import csv
import io
import json
import re
from dataclasses import dataclass
from itertools import groupby
from string import ascii_lowercase, digits
from urllib.parse import unquote, urlsplit

REQUIRED_FIELDS = {
    "crime": ("categorie", "date", "quart", "pdq", "latitude", "longitude"),
    "accidents": ("gravite", "cd_muncp", "dt_accdn", "loc_lat", "loc_long", "mrc"),
}
FIELDS = REQUIRED_FIELDS["crime"] + REQUIRED_FIELDS["accidents"]
INVALID = object()


@dataclass
class Document:
    kind: str
    names: list[str]
    records: list[dict]


def load_json(text: str | None) -> object:
    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_int=str, parse_float=str, parse_constant=refuse)
    except (TypeError, ValueError):
        return INVALID


def as_text(value: object) -> str | None:
    return str(value).lower() if isinstance(value, bool) else value


def detect_file_format(path: str) -> str:
    if re.search(r"\.ndjson|\.jsonl", path.lower()):
        return "ndjson"
    return "json" if re.search(r"\.json|\.geojson", path.lower()) else "csv"


def read_document(
    path: str, content: str | None, separator: str | None = None
) -> Document | None:
    kind = detect_file_format(path)
    if content is None:
        return None
    if kind == "csv":
        text = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        header, *lines = [
            row for row in csv.reader(text, delimiter=separator or ",") if row
        ] or [[]]
        records = [
            {name: cell or None for name, cell in zip(header, line)} for line in lines
        ]
        return Document(kind, header, records)

    value = (
        [load_json(line) for line in content.split("\n")]
        if kind == "ndjson"
        else load_json(content)
    )
    if value is INVALID:
        return None
    if isinstance(value, dict):
        features = [
            member for key, member in value.items() if key.lower() == "features"
        ]
        if features:
            kind = "geojson"
            listed = features[0] if isinstance(features[0], list) else []
            value = [isinstance(f, dict) and f.get("properties") or {} for f in listed]
    records = [
        item
        for item in (value if isinstance(value, list) else [value])
        if isinstance(item, dict)
    ]
    return Document(kind, list({key for record in records for key in record}), records)


def normalize_column_name(name: str) -> str:
    runs = groupby(
        name.strip().lower(), lambda char: char in f"{ascii_lowercase}{digits}_"
    )
    return "".join("".join(run) if is_kept else "_" for is_kept, run in runs)


def check_file(file: dict) -> tuple[tuple, str | None, list[tuple]]:
    """A raw file's row in the schema report, its kind, and its records if it is accepted."""
    path = file["file_path"]
    document = read_document(path, file["file_content"], file["sep"])
    if document is None:
        return (path, detect_file_format(path), None, None, "unreadable"), None, []
    fields = {normalize_column_name(name) for name in document.names}
    missing = (
        set(REQUIRED_FIELDS.get(file["dataset"], REQUIRED_FIELDS["accidents"])) - fields
    )
    status = (
        "collision"
        if len(fields) < len(document.names)
        else "missing_columns" if missing else "ok"
    )
    renamed = [
        {normalize_column_name(key): value for key, value in record.items()}
        for record in document.records
    ]
    records = [
        (path, *[as_text(record.get(name)) for name in FIELDS]) for record in renamed
    ]
    report = (
        path,
        detect_file_format(path),
        ",".join(sorted(fields)),
        ",".join(sorted(missing)),
        status,
    )
    return report, document.kind, records if status == "ok" else []


def parse_api_result(status: int | None, body: str | None) -> dict | None:
    reply = load_json(body)
    if status is None or status >= 400 or not isinstance(reply, dict):
        return None
    result = reply.get("result")
    return result if reply.get("success") is True and isinstance(result, dict) else None


def read_paged_records(pages: list[dict]) -> tuple[list[dict], bool]:
    """The records of one pull's pages, and whether they ended at a failed page."""
    records = []
    for _, page in sorted({page["page_offset"]: page for page in pages}.items()):
        result = parse_api_result(page["http_status"], page["page_body"])
        if result is None or not result.get("records"):
            return records, result is None
        records += result["records"]
    return records, False


def get_row_limit(pull: dict) -> int:
    return 2_000_000 if pull["max_rows"] is None else max(pull["max_rows"], 0)


def filter_and_limit_records(pull: dict, records: list[dict]) -> list[dict]:
    entries = [entry.partition("=") for entry in pull["filters"] or [] if entry]
    wanted = {field.strip(): value.strip() for field, sign, value in entries if sign}
    passing = [
        r
        for r in records
        if all(as_text(r.get(name)) == wanted[name] for name in wanted)
    ]
    return passing[: get_row_limit(pull)]


def read_downloaded_records(pull: dict) -> tuple[str | None, list[dict]]:
    """The name of a pull's file and the records kept from it."""
    url = (parse_api_result(pull["show_status"], pull["show_body"]) or {}).get("url")
    if not url:
        return None, []
    name = unquote(urlsplit(url).path.rpartition("/")[2]) or "downloaded_resource"
    document = read_document(name, pull["file_content"])
    return name, filter_and_limit_records(pull, document.records) if document else []


def extract_portal_fields(record: dict) -> list[str | None]:
    return [as_text(record.get(name.upper())) for name in FIELDS]


def expected_ingested_rows(
    pulls: list[dict], pages_by_pull: dict[int, list[dict]]
) -> list[tuple]:
    """The records left in the raw zone after running the pulls one after another."""
    zone = {}
    for pull in sorted(pulls, key=lambda pull: pull["pull_id"]):
        records, failed = read_paged_records(pages_by_pull.get(pull["pull_id"], []))
        origin, records = "pages", filter_and_limit_records(pull, records)
        if not records or (failed and len(records) < get_row_limit(pull)):
            origin, records = "file", read_downloaded_records(pull)[1]
        if records:
            day = pull["pull_date"]
            path = f"{pull['prefix']}/{day:%Y-%m}/{pull['dataset_name']}-{day}.ndjson"
            zone[path] = [
                (path, number, pull["pull_id"], origin, *extract_portal_fields(record))
                for number, record in enumerate(records, 1)
            ]
    return [row for rows in zone.values() for row in rows]
