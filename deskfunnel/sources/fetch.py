"""Fetch pages in parallel from a caller-supplied source.

The library stores no endpoints or credentials and makes no requests itself. Responses are written
to a landing directory before being read, so downstream steps and their retries never refetch.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from deskfunnel.config import BOTH_FEEDS, DateWindow
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.schemas import LOG_PAGES, build_struct, select_fields
from deskfunnel.sources.inputs import read_table
from deskfunnel.sources.pages import page_outcomes
from deskfunnel.sources.scratch import materialize

# The parameters of a load. A request is identified by its load and page number.
LOAD_COLUMNS = ("load_id", "entity_type", "performer_type", "start_date", "end_date")
REQUEST_KEY = ("load_id", "page_number")

# Maps requests to landed-page rows. For the audit log, there is at most one row per request.
PageSource = Callable[[DataFrame], DataFrame]

# Delay before the first retry; it doubles with each subsequent retry.
INITIAL_BACKOFF_SECONDS = 0.5

# Possibly transient failures: no response, timeout, rate limit or server error.
_RETRYABLE_STATUSES = frozenset([None, 408, 429, *range(500, 600)])
_RESPONSE_SCHEMA = select_fields(LOG_PAGES, "fetched_at", "http_status", "body")
_REQUESTS_PER_BLOCK = 100
_PAGES_IN_MEMORY = 100
_log = logging.getLogger(__name__)


def make_replay_source(log_pages: DataFrame) -> PageSource:
    """Create a source that replays the latest landed page for each request, even if it failed."""
    responses = keep_latest(log_pages, REQUEST_KEY, struct("fetched_at", "page_id"))
    # A semi join would be pushed below the deduplication and process every duplicate of a page.
    return lambda requests: responses.join(
        requests.select(*REQUEST_KEY), list(REQUEST_KEY)
    )


def make_function_source(
    fetch: Callable[[dict[str, Any]], tuple[int, str] | None],
    connections: int = 8,
    attempts: int = 1,
    first_pause: float = INITIAL_BACKOFF_SECONDS,
) -> PageSource:
    """Create a source that calls `fetch` on the executors, using `connections` tasks.

    `fetch` takes a request dict and returns the status and body, or None if the page does not
    exist. An `OSError`, which covers the usual network errors, is a failure with no status.
    These failures, timeouts, rate limits and server errors are retried with exponential backoff,
    up to `attempts` tries in total. Only the last response is landed; earlier attempts are logged
    on the executor.

    A retried task refetches its pages. Response timestamps are in UTC on every machine.
    """

    def fetch_once(request: dict[str, Any]) -> tuple[int | None, str] | None:
        try:
            return fetch(request)
        except OSError as error:
            return None, repr(error)

    def fetch_with_retries(request: dict[str, Any]) -> dict[str, Any] | None:
        response = fetch_once(request)
        for retry in range(attempts - 1):
            if response is None or response[0] not in _RETRYABLE_STATUSES:
                break
            _log.warning(
                "Request %s got status %s and is made again", request, response[0]
            )
            time.sleep(first_pause * 2**retry)
            response = fetch_once(request)
        if response is None:
            return None
        status, body = response
        now = datetime.now(UTC).replace(tzinfo=None)
        return {**request, "fetched_at": now, "http_status": status, "body": body}

    def source(requests: DataFrame) -> DataFrame:
        schema = build_struct(requests.schema, _RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (request for batch in batches for request in batch.to_pylist())
            for pages in batched(
                filter(None, map(fetch_with_retries, pending)), _PAGES_IN_MEMORY
            ):
                yield pa.RecordBatch.from_pylist(list(pages), arrow_schema)

        responses = requests.repartition(connections).mapInArrow(
            fetch_partition, schema
        )
        return responses.withColumn(
            "page_id", xxhash64(*requests.columns, "fetched_at")
        )

    return source


def build_daily_loads(
    spark: SparkSession, window: DateWindow, performer_types: Sequence[str] = BOTH_FEEDS
) -> DataFrame:
    """Build one new load per day and performer type in the date window."""
    days = spark.createDataFrame([(day,) for day in window.days()], "start_date date")
    return days.withColumn(
        "performer_type", explode(lit(list(performer_types)))
    ).select(
        xxhash64(lit(uuid4().hex), "start_date", "performer_type").alias("load_id"),
        lit("Order").alias("entity_type"),
        "performer_type",
        "start_date",
        date_add("start_date", 1).alias("end_date"),
    )


def fetch_pages(loads: DataFrame, source: PageSource, landing_dir: str) -> DataFrame:
    """Fetch all pages of `loads` into the new directory `landing_dir` and report the outcomes.

    Page 1 of every load is fetched first, and its page count determines the remaining requests.
    The result has one row per request, with an `outcome` of ok, empty, failed or missing.
    """
    first_requests = loads.select(*LOAD_COLUMNS, lit(1).alias("page_number"))
    first = request_pages(first_requests, source, f"{landing_dir}/wave=1")
    first = materialize(
        first.withColumnRenamed("stated_count", "pages_count"), "first-pages"
    )
    rest = request_pages(
        generate_page_requests(first, lowest=2), source, f"{landing_dir}/wave=2"
    )
    report_columns = [*REQUEST_KEY, "pages_count", "page_id", "outcome", "entries"]
    return first.select(*report_columns).union(rest.select(*report_columns))


def request_pages(
    requests: DataFrame, source: PageSource, landing_dir: str
) -> DataFrame:
    """Write the responses to the new directory `landing_dir` and add each request's `outcome`."""
    source(requests.select(*LOAD_COLUMNS, "page_number")).to(LOG_PAGES).write.parquet(
        landing_dir
    )
    outcomes = page_outcomes(
        read_table(requests.sparkSession, landing_dir, "log_pages")
    ).select(*REQUEST_KEY, "page_id", "outcome", "entries", "stated_count")
    joined = requests.join(outcomes, list(REQUEST_KEY), "left")
    return joined.fillna({"outcome": "missing", "entries": 0})


def generate_page_requests(loads: DataFrame, lowest: int) -> DataFrame:
    """Generate one request per page, from `lowest` through each load's `pages_count`.

    Requests are generated in blocks to distribute a very large load across many tasks.
    """
    end = col("pages_count")
    start = col("block_start")
    blocks = loads.where(end >= lowest).select(
        *LOAD_COLUMNS,
        end,
        explode(sequence(lit(lowest), end, lit(_REQUESTS_PER_BLOCK))).alias(
            "block_start"
        ),
    )
    page_numbers = sequence(
        start, start + least(end - start, lit(_REQUESTS_PER_BLOCK - 1))
    )
    requests = blocks.repartition("load_id", "block_start").select(
        *LOAD_COLUMNS, end, explode(page_numbers).alias("page_number")
    )
    # The explicit lower bound enables predicate pushdown into a table-backed source.
    return requests.where(col("page_number") >= lowest)
