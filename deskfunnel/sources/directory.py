"""Paginated fetching of the user directory, whose responses include no page count."""

import logging
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from deskfunnel.schemas import USER_PAGES
from deskfunnel.sources.fetch import PageSource
from deskfunnel.sources.pages import USER_PAGE, deduplicate_pages, parse_pages
from deskfunnel.sources.scratch import materialize, staged

# A fetch covers either banned or unbanned users on one date; a request is one page of a fetch.
FETCH_KEY = ["fetch_date", "banned"]
REQUEST_KEY = [*FETCH_KEY, "page_number"]
# Abort fetching from a live source after this many consecutive failed pages.
MAX_CONSECUTIVE_FAILURES = 500

_FIRST_WAVE = 32
_MAX_BATCH_SIZE = 1 << 16
_SUCCESS_OUTCOMES = ("ok", "empty")
_log = logging.getLogger(__name__)


class IncompleteFetchError(Exception):
    """Raised when some directory pages could not be fetched."""


def build_directory_replay(user_pages: DataFrame) -> tuple[DataFrame, PageSource]:
    """Return the fetch keys in `user_pages` and a source that replays them, including retries."""
    pages = deduplicate_pages(user_pages).withColumn(
        "fetch_date", col("fetched_at").cast("date")
    )
    return pages.select(*FETCH_KEY).distinct(), lambda requests: pages.join(
        requests, REQUEST_KEY
    )


def fetch_directory(
    fetches: DataFrame,
    source: PageSource,
    landing: str,
    patience: int | None = MAX_CONSECUTIVE_FAILURES,
) -> DataFrame:
    """Write all pages of `fetches` to the new folder `landing` and return a per-response report.

    A fetch ends at the first missing or empty page. A failed page is logged immediately and does
    not end the fetch. Pages are requested in batches of increasing size, and responses past the
    end are discarded. Raises `IncompleteFetchError` after `patience` consecutive failed pages.
    """
    reports = []
    start_page = 1
    batch_size = _FIRST_WAVE
    active_fetches = materialize(
        fetches.select(*FETCH_KEY, lit(0).alias("last_good")), "fetches"
    )
    for batch_number in count(1):
        page_numbers = sequence(lit(start_page), lit(start_page + batch_size - 1))
        requests = active_fetches.withColumn("page_number", explode(page_numbers))
        report, active_fetches = _fetch_batch(
            requests, source, f"{landing}/wave={batch_number}"
        )
        reports.append(report)
        _log_failures(report)

        start_page = start_page + batch_size
        batch_size = min(2 * batch_size, _MAX_BATCH_SIZE)
        last_success_page = active_fetches.agg(F.min("last_good")).first()[0]
        if last_success_page is None:
            return _with_recovery_flag(reduce(DataFrame.union, reports))
        if patience is not None and start_page - 1 - last_success_page >= patience:
            raise IncompleteFetchError(
                f"all pages from {last_success_page + 1} to {start_page - 1} failed"
            )


def get_failed_requests(report: DataFrame) -> DataFrame:
    """Return the requests that have no successful response and need to be retried."""
    has_success = bool_or(col("outcome").isin(*_SUCCESS_OUTCOMES)).alias("good")
    request_statuses = report.groupBy(*REQUEST_KEY).agg(has_success)
    return request_statuses.filter(~col("good")).drop("good")


def _fetch_batch(
    requests: DataFrame, source: PageSource, landing: str
) -> tuple[DataFrame, DataFrame]:
    """Fetch and write one batch, returning its response outcomes and the unfinished fetches."""
    with staged(source(requests.select(*REQUEST_KEY)), "answers") as responses:
        outcomes = materialize(_classify_responses(responses), "outcomes")
        successes = (
            outcomes.filter(col("outcome").isin(*_SUCCESS_OUTCOMES))
            .groupBy(*REQUEST_KEY)
            .max("records")
        )
        response_counts = requests.join(
            outcomes.groupBy(*REQUEST_KEY).count(), REQUEST_KEY, "left"
        )
        pages = response_counts.join(
            successes.toDF(*REQUEST_KEY, "most"), REQUEST_KEY, "left"
        )

        page_number = col("page_number")
        is_end = isnull("count") | (col("most") == 0)
        last_success_page = when(isnotnull("most"), page_number).otherwise(
            col("last_good")
        )
        progress = pages.groupBy(*FETCH_KEY).agg(
            F.min(when(is_end, page_number)).alias("end"),
            F.max(last_success_page).alias("last_good"),
        )
        progress = materialize(progress, "progress")

        def drop_pages_past_end(df: DataFrame) -> DataFrame:
            in_range = isnull("end") | (page_number <= col("end"))
            return df.join(progress, FETCH_KEY).filter(in_range).select(*df.columns)

        drop_pages_past_end(responses).to(USER_PAGES).write.parquet(landing)
    return drop_pages_past_end(outcomes), progress.filter(isnull("end")).drop("end")


def _classify_responses(responses: DataFrame) -> DataFrame:
    failure = col("failure")
    record_count = coalesce(array_size("content.users"), lit(0))
    outcome = (
        when(failure == "no_status", "no_response")
        .when(failure == "empty_body", "bad_json")
        .when(failure.isNotNull(), failure)
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return parse_pages(responses, USER_PAGE).select(
        "page_id",
        *REQUEST_KEY,
        "http_status",
        outcome.alias("outcome"),
        record_count.alias("records"),
        "fetched_at",
    )


def _log_failures(report: DataFrame) -> None:
    failures = report.filter(~col("outcome").isin(*_SUCCESS_OUTCOMES)).select(
        *REQUEST_KEY, "outcome"
    )
    for request in failures.toLocalIterator():
        _log.warning(
            "Directory fetch of %s, banned=%s: page %d failed with %s", *request
        )


def _with_recovery_flag(report: DataFrame) -> DataFrame:
    """Add a `recovered` flag marking failures followed by a success for the same request."""
    is_success = col("outcome").isin(*_SUCCESS_OUTCOMES)
    arrival = struct("fetched_at", "page_id")
    latest_successes = (
        report.filter(is_success)
        .groupBy(*REQUEST_KEY)
        .agg(F.max(arrival).alias("latest"))
    )
    is_recovered = when(~is_success, (col("latest") > arrival).eqNullSafe(True))
    return report.join(latest_successes, REQUEST_KEY, "left").select(
        *report.drop("fetched_at").columns, is_recovered.alias("recovered")
    )
