"""Check landed loads for completeness and refetch missing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode_outer,
    isnull,
    max_by,
    struct,
    when,
)

from deskfunnel.operators.skew import aggregate_in_steps
from deskfunnel.sources.fetch import (
    LOAD_COLUMNS,
    REQUEST_KEY,
    PageSource,
    generate_page_requests,
    request_pages,
)
from deskfunnel.sources.files import Folder
from deskfunnel.sources.inputs import read_table
from deskfunnel.sources.pages import LOG_PAGE_SUMMARY, page_outcomes, parse_pages
from deskfunnel.sources.scratch import materialize


def load_completeness(log_pages: DataFrame) -> DataFrame:
    """Count landed, failed, expected and missing pages per load, and flag source changes.

    A page number is missing unless it has a valid, non-empty page. `source_moved` is true if the
    pages disagree on the total entry count, in which case pagination may have skipped entries.
    """
    page_metadata = parse_pages(log_pages, LOG_PAGE_SUMMARY).select(
        "load_id",
        "page_id",
        "page_number",
        col("failure").isNotNull().alias("failed"),
        "content.pageInfo.pagesCount",
        "content.pageInfo.itemsCount",
        (array_size("content.log") > 0).alias("has_entries"),
        col("content.log.id").alias("entry_ids"),
    )
    pages = materialize(page_metadata, "page-facts")
    is_found = col("has_entries") & col("page_number").between(1, col("pages_expected"))
    loads = aggregate_in_steps(
        pages.drop("entry_ids"),
        "load_id",
        {"pages_expected": F.max("pagesCount")},
        {
            "pages_landed": count_distinct("page_id"),
            "pages_failed": count_distinct(when(col("failed"), col("page_id"))),
            "pages_found": count_distinct(when(is_found, col("page_number"))),
            "items_expected": F.max("itemsCount"),
            "source_moved": (F.min("itemsCount") < F.max("itemsCount")).eqNullSafe(
                True
            ),
        },
    )
    entry_counts = (
        pages.select("load_id", explode_outer("entry_ids").alias("id"))
        .groupBy("load_id")
        .agg(count_distinct("id").alias("distinct_entries"))
    )
    expected_count = col("pages_expected")
    missing_count = when(expected_count < 0, 0).otherwise(
        expected_count - col("pages_found")
    )
    return loads.join(entry_counts, "load_id").select(
        "load_id",
        "pages_landed",
        "pages_failed",
        "pages_expected",
        missing_count.alias("pages_missing"),
        "items_expected",
        "distinct_entries",
        "source_moved",
        missing_count.eqNullSafe(0).alias("is_complete"),
    )


def missing_pages(log_pages: DataFrame) -> DataFrame:
    """Return the requests needed to complete each load, with their `attempts` and `last_outcome`.

    A load needs a valid, non-empty page for every number up to its highest reported page count.
    If no page reports a count, it needs a valid first page to read the count from.
    """
    pages = materialize(page_outcomes(log_pages), "page-outcomes")
    fetch_order = struct("fetched_at", "page_id")
    has_first_page = bool_or((col("page_number") == 1) & isnull("failure"))
    loads = pages.groupBy("load_id").agg(
        *[max_by(name, fetch_order).alias(name) for name in LOAD_COLUMNS[1:]],
        coalesce(F.max("stated_count"), when(has_first_page, 0).otherwise(1)).alias(
            "pages_count"
        ),
    )
    attempts = pages.groupBy(*REQUEST_KEY).agg(
        count_distinct("page_id").alias("attempts"),
        max_by(coalesce("failure", "outcome"), fetch_order).alias("last_outcome"),
        F.max("entries").alias("entries"),
    )
    requests = generate_page_requests(loads, lowest=1).join(
        attempts, list(REQUEST_KEY), "left"
    )
    return (
        requests.fillna({"attempts": 0, "last_outcome": "missing", "entries": 0})
        .filter(col("entries") == 0)
        .select(*LOAD_COLUMNS, "page_number", "attempts", "last_outcome")
    )


def refetch_missing_pages(
    spark: SparkSession, source: PageSource, landing_dir: str
) -> DataFrame:
    """Fetch missing pages into a `fetch_pages` directory and return each request's outcome."""
    requests = missing_pages(read_table(spark, landing_dir, "log_pages"))
    next_wave = len(Folder(spark, landing_dir).names()) + 1
    responses = request_pages(requests, source, f"{landing_dir}/wave={next_wave}")
    return responses.select(*REQUEST_KEY, "page_id", "outcome", "entries")
