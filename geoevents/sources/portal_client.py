"""Fetch responses from a live CKAN portal on the executors, in the schemas that `portal` reads."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from http.client import HTTPException, HTTPResponse, IncompleteRead
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.functions.json_text import as_integer
from geoevents.functions.text import url_file_name
from geoevents.schemas import PORTAL_PAGES
from geoevents.sources.documents import detected_format
from geoevents.sources.pieces import to_csv_documents, concat_in_order
from geoevents.sources.portal import (
    UNLIMITED_ROWS,
    parse_api_result,
    parse_pull_options,
    with_metadata,
)
from geoevents.workers import register_pickle_by_value
from geoevents.workspace import materialize

register_pickle_by_value(__name__)

# An HTTP status and body; both are None if no response was received.
ApiResponse = tuple[int | None, str | None]

PAGES_PER_RANGE = 20
READ_BYTES = 2**16
TRANSPORT_ERRORS = (OSError, HTTPException, ValueError)
TOO_MANY_REQUESTS = 429


def http_get(url: str, timeout_s: float) -> ApiResponse:
    try:
        with _open(url, timeout_s) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except TRANSPORT_ERRORS:
        return None, None


def http_download(url: str, timeout_s: float) -> Iterator[bytes]:
    """Stream a URL's content in chunks. Raises one of `TRANSPORT_ERRORS` if the download is incomplete."""
    with _open(url, timeout_s) as response:
        while chunk := response.read(READ_BYTES):
            yield chunk
        if response.length:
            raise IncompleteRead(b"", response.length)


def _open(url: str, timeout_s: float) -> HTTPResponse:
    """Open a URL. Only HTTP(S) is allowed, because some URLs are supplied by the portal."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"{url} is no HTTP URL")
    return urllib.request.urlopen(
        urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=timeout_s
    )


@dataclass(frozen=True)
class PortalClient:
    """A client for a portal's action API, such as https://host/api/3/action.

    At most `connections` requests run concurrently, each followed by a pause. Connection failures, server
    errors, rate limiting and interrupted downloads are retried with exponential backoff, up to `attempts`
    tries in total. Responses are materialized, because repeating a request may return a different result.
    """

    api_base: str
    connections: int = 4
    pause_s: float = 0.1
    api_timeout_s: float = 60.0
    download_timeout_s: float = 300.0
    attempts: int = 4
    piece_bytes: int = 2**20
    get: Callable[[str, float], ApiResponse] = http_get
    download: Callable[[str, float], Iterable[bytes]] = http_download

    def fetch_pages(self, pulls: DataFrame) -> DataFrame:
        """Fetch the pages of each pull, pushing its filters down to the portal.

        Each pull is split into offset ranges that are fetched in parallel, or a single range if the portal
        reports no total. One record past the row limit is requested to detect truncation.
        """
        requests = pulls.withColumns(parse_pull_options()).selectExpr(
            "pull_id",
            "resource_id",
            "page_size",
            f"least(cap, {UNLIMITED_ROWS}) + 1 AS cap",
            "to_json(conditions) AS conditions",
        )
        probes = self._run(
            requests.selectExpr("*", "0 AS start", "1 AS stop"),
            self._pages,
            PORTAL_PAGES,
        )
        total = as_integer(
            parse_api_result(F.col("http_status"), F.col("page_body"))["total"]
        )
        ranges = (
            requests.join(probes.select("pull_id", total.alias("total")), "pull_id")
            .where("cap > 0")
            .selectExpr(
                "*",
                f"bigint(page_size) * {PAGES_PER_RANGE} AS step",
                "greatest(least(zeroifnull(total), cap) - 1, 0) AS last",
            )
            .selectExpr("*", "explode(sequence(0L, last, step)) AS start")
            .withColumn("stop", F.expr("if(start + step > last, cap, start + step)"))
        )
        return self._run(ranges, self._pages, PORTAL_PAGES)

    def with_files(self, pulls: DataFrame, whole: bool = False) -> DataFrame:
        """Add each resource's metadata response (`show_status`, `show_body`) and its `file_content`.

        Unless `whole` is set, a CSV or NDJSON file is split into rows ordered by `place`, each holding
        a document of about `piece_bytes`. The content is null if the file cannot be downloaded in full.
        """
        schema = "pull_id bigint, show_status int, show_body string"
        responses = self._run(
            pulls.select("pull_id", "resource_id"), self._metadata, schema
        )
        file_format = (
            F.lit("json") if whole else detected_format(url_file_name(F.col("url")))
        )
        file_requests = (
            with_metadata(responses)
            .select("pull_id", "url", file_format.alias("format"))
            .dropna()
        )

        schema = "pull_id bigint, format string, attempt int, place bigint, file_content string"
        all_chunks = self._run(file_requests, self._pieces, schema)
        completed_attempts = all_chunks.where("file_content IS NULL").select(
            "pull_id", "attempt"
        )
        chunks = materialize(
            all_chunks.dropna().join(
                completed_attempts, ["pull_id", "attempt"], "left_semi"
            )
        )

        columns = ["pull_id", "place", "file_content"]
        csv_documents = to_csv_documents(chunks.where("format = 'csv'"), "pull_id", ",")
        json_documents = (
            chunks.where("format = 'json'")
            .groupBy("pull_id")
            .agg(F.min("place"), concat_in_order())
        )
        documents = (
            csv_documents[columns]
            .union(chunks.where("format = 'ndjson'")[columns])
            .union(json_documents)
        )
        return (
            pulls.join(responses, "pull_id")
            .join(documents, "pull_id", "left")
            .fillna({"place": 0})
        )

    def _run(
        self, requests: DataFrame, fetch: Callable[[Any], Iterator[tuple]], schema: str
    ) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for request in batch.itertuples():
                    yield from (pd.DataFrame([row]) for row in fetch(request))

        return materialize(
            requests.repartition(self.connections).mapInPandas(fetch_partition, schema)
        )

    def _attempts(self) -> Iterator[int]:
        for attempt in range(self.attempts):
            time.sleep(self.pause_s * (4**attempt - 1))
            yield attempt

    def _call(self, action: str, **parameters: object) -> tuple[ApiResponse, dict]:
        """Call an API action with retries. Return the response and its `result`, which is empty on failure."""
        url = (
            f"{self.api_base.rstrip('/')}/{action}?{urllib.parse.urlencode(parameters)}"
        )
        for _ in self._attempts():
            status, body = response = self.get(url, self.api_timeout_s)
            if status is not None and status < 500 and status != TOO_MANY_REQUESTS:
                break
        time.sleep(self.pause_s)
        try:
            payload = json.loads(body)
            return response, (
                dict(payload["result"])
                if status < 400 and payload["success"] is True
                else {}
            )
        except (TypeError, ValueError, KeyError):
            return response, {}

    def _pages(self, offset_range: Any) -> Iterator[tuple]:
        """Yield a range's pages. The offset advances by the records returned, so short pages leave no gaps."""
        offset = offset_range.start
        while offset < offset_range.stop:
            response, result = self._call(
                "datastore_search",
                resource_id=offset_range.resource_id,
                filters=offset_range.conditions,
                sort="_id",
                offset=offset,
                limit=min(offset_range.page_size, offset_range.stop - offset),
            )
            yield offset_range.pull_id, offset, *response
            records = result.get("records")
            if not (isinstance(records, list) and records):
                return
            offset += len(records)

    def _metadata(self, pull: Any) -> Iterator[tuple]:
        yield pull.pull_id, *self._call("resource_show", id=pull.resource_id)[0]

    def _pieces(self, file: Any) -> Iterator[tuple]:
        """Yield a file's chunks as they arrive. A final null-content row marks the attempt that completed."""
        for attempt in self._attempts():
            try:
                chunks = self.download(file.url, self.download_timeout_s)
                for chunk_index, lines in enumerate(
                    _rechunk_by_lines(chunks, self.piece_bytes)
                ):
                    text = lines.decode(
                        "utf-8" if chunk_index or file.format != "csv" else "utf-8-sig",
                        "replace",
                    )
                    yield file.pull_id, file.format, attempt, chunk_index, text
            except TRANSPORT_ERRORS:
                continue
            yield file.pull_id, file.format, attempt, -1, None
            return


def _rechunk_by_lines(chunks: Iterable[bytes], target_size: int) -> Iterator[bytes]:
    """Yield newline-terminated chunks of about `target_size` bytes, then the remainder, which may be empty."""
    buffer = bytearray()
    for chunk in chunks:
        lines, line_break, remainder = chunk.rpartition(b"\n")
        buffer += lines + line_break
        if line_break and len(buffer) >= target_size:
            yield bytes(buffer)
            buffer.clear()
        buffer += remainder
    yield bytes(buffer)
