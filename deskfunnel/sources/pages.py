"""Parse landed responses.

A page is *valid* if its status is below 400 and its body is a single complete JSON object with
the expected content. Any other page has *failed* and yields no records, even if it is partially
parseable. A type mismatch invalidates only the affected record, which fails as `bad_type`.
"""

from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from deskfunnel import schemas
from deskfunnel.config import PAGE_SIZE
from deskfunnel.functions.columns import with_pushdown_barrier, let_binding
from deskfunnel.operators.keyed import broadcast_if_small, keep_latest
from deskfunnel.operators.skew import find_hot_keys
from deskfunnel.schemas import BOOLEAN, TEXT, build_struct
from deskfunnel.sources.scratch import materialize

# The sentinel and corrupt-record field names are randomized so that no response can spoof them.
_SEAL = f"seal_{uuid4().hex}"
_UNREADABLE = f"unreadable_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _UNREADABLE,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class PageFormat:
    """The location of the records in a response type, and the page-level columns they inherit."""

    fetcher: str
    content: StructType
    list_key: str
    record_keys: dict[str, str]
    page_columns: tuple[str, ...]

    def record_type(self) -> StructType:
        """Return the record schema, plus a corrupt-record field for unparseable JSON."""
        return build_struct(
            self.content[self.list_key].dataType.elementType, **{_UNREADABLE: TEXT}
        )

    def other_content(self) -> StructType:
        """Return the content schema without the records array."""
        return StructType(
            [field for field in self.content if field.name != self.list_key]
        )


LOG_PAGE = PageFormat(
    "logsFetcher",
    schemas.LOG_CONTENT,
    "log",
    schemas.ENTRY_KEYS,
    ("entity_type", "performer_type"),
)
USER_PAGE = PageFormat(
    "usersFetcher", schemas.USER_CONTENT, "users", schemas.USER_KEYS, ("banned",)
)
# Parses only entry ids and pagination metadata. Skipping the snapshots is several times faster.
LOG_PAGE_SUMMARY = replace(
    LOG_PAGE, content=schemas.LOG_SUMMARY, record_keys={"id": "id"}
)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep the latest row per `page_id`. Only the bodies of duplicate pages are shuffled."""
    duplicates = (
        pages.groupBy("page_id").count().filter(col("count") > 1).select("page_id")
    )
    dup_ids = broadcast_if_small(materialize(duplicates, "repeated-pages"))
    latest = keep_latest(
        pages.join(dup_ids, "page_id", "left_semi"), ["page_id"], "fetched_at"
    )
    return pages.join(dup_ids, "page_id", "left_anti").union(latest)


def rebalance_pages(pages: DataFrame) -> DataFrame:
    """Balance the parsing of newly read pages across tasks, without shuffling a large input.

    JSON compresses so well that a small file can take minutes to parse, so an input that would
    leave most cores idle is repartitioned across all of them. Duplicate pages compress to almost
    nothing, so in a large input, heavily duplicated pages (hot keys) are deduplicated.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    num_nonempty_partitions = pages.select(spark_partition_id()).distinct().count()
    if 2 * num_nonempty_partitions <= num_cores:
        return pages.repartition(num_cores)
    hot_keys = find_hot_keys(pages, ["page_id"], weight=PAGE_SIZE)
    if hot_keys is None:
        return pages
    return hot_keys.ordinary_rows(pages).union(hot_keys.hot_rows(pages).distinct())


def parse_pages(pages: DataFrame, page_format: PageFormat) -> DataFrame:
    """Add the parsed `content` for valid pages and a `failure` reason for failed pages.

    A body is reparsed record by record only if it cannot be parsed in a single pass.
    """
    body = when(col("http_status") < 400, col("body"))
    fields = {page_format.list_key: ArrayType(page_format.record_type())}
    fast_path = _parse_content(
        body, page_format, build_struct(page_format.other_content(), **fields)
    )

    def build_result(content: Column) -> Column:
        failure = (
            when(isnull("http_status"), "no_status")
            .when(col("http_status") >= 400, "http_error")
            .when(body.isNull() | (body == ""), "empty_body")
            .when(_parse_response(body, build_struct()).isNull(), "bad_json")
            .otherwise("no_data")
        )
        failure = when(content.isNull(), failure)
        return struct(failure.alias("failure"), content.alias("content"))

    result = let_binding(
        coalesce(fast_path, _parse_content_by_record(body, page_format)), build_result
    )
    return pages.select("*", with_pushdown_barrier(result, "parsed")).select(
        *pages.columns, "parsed.*"
    )


def page_outcomes(log_pages: DataFrame) -> DataFrame:
    """Add each log page's `failure`, `entries`, `stated_count` (reported page count) and `outcome`.

    The outcome is ok, empty or failed.
    """
    entries = coalesce(array_size("content.log"), lit(0))
    outcome = (
        when(isnotnull("failure"), "failed").when(entries > 0, "ok").otherwise("empty")
    )
    page_count = col("content.pageInfo.pagesCount").try_cast("int")
    summary = {"entries": entries, "stated_count": page_count, "outcome": outcome}
    return (
        parse_pages(log_pages, LOG_PAGE_SUMMARY)
        .withColumns(summary)
        .drop("body", "content")
    )


def parse_records_and_failures(pages: DataFrame, page_format: PageFormat) -> DataFrame:
    """Parse pages once, returning one row per record of a valid page and one per failed page.

    Every row has an `arrival`. `failure` and `failed_body` are set only for failed pages and
    records with a type mismatch; the record columns of those rows are null.
    """
    is_failed = col("failure").isNotNull()
    parsed = parse_pages(pages, page_format).select(
        "page_id",
        "fetched_at",
        *page_format.page_columns,
        "failure",
        when(is_failed, col("body")).alias("failed_body"),
        col("content")[page_format.list_key].alias("records"),
    )
    exploded = parsed.select("*", posexplode_outer("records").alias("index", "record"))
    arrival = struct(
        col("fetched_at").alias("at"),
        col("page_id").alias("source_id"),
        coalesce(col("index") + 1, lit(0)).alias("entry_no"),
    )
    corrupt_record = col("record")[_UNREADABLE]
    return exploded.filter(is_failed | col("index").isNotNull()).select(
        arrival.alias("arrival"),
        *page_format.page_columns,
        *[
            col("record")[key].alias(name)
            for name, key in page_format.record_keys.items()
        ],
        coalesce("failure", when(corrupt_record.isNotNull(), "bad_type")).alias(
            "failure"
        ),
        coalesce("failed_body", corrupt_record).alias("failed_body"),
    )


def _parse_response(body: Column, schema: StructType) -> Column:
    """Parse the body as a struct; null unless it is one complete JSON object matching `schema`."""
    # `from_json` ignores anything after the first value. Wrap the body in an array and require a
    # sentinel right after it, so that trailing text or a second response is treated as an error.
    array_type = ArrayType(build_struct(schema, **{_SEAL: BOOLEAN}))
    wrapped_json = concat(lit(f'{{"{_SEAL}":['), body, lit(f',{{"{_SEAL}":true}}]}}'))

    def unwrap(envelope: Column) -> Column:
        is_valid = envelope[_UNREADABLE].isNull() & get(envelope[_SEAL], 1)[_SEAL]
        return when(is_valid, get(envelope[_SEAL], 0))

    envelope_schema = build_struct(**{_SEAL: array_type, _UNREADABLE: TEXT})
    return let_binding(
        from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _parse_content(
    body: Column, page_format: PageFormat, content: StructType
) -> Column:
    fetcher = page_format.fetcher
    return _parse_response(body, build_struct(data=build_struct(**{fetcher: content})))[
        "data"
    ][fetcher]


def _parse_content_by_record(body: Column, page_format: PageFormat) -> Column:
    """Parse the content record by record; a record with a type mismatch keeps only its raw JSON."""
    schema = page_format.record_type()
    metadata = page_format.other_content()
    key = page_format.list_key
    null_record = struct(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])

    def parse_record(raw_json: Column) -> Column:
        corrupt_record = null_record.withField(_UNREADABLE, raw_json)
        return let_binding(
            from_json(raw_json, schema, _STRICT_JSON_OPTIONS),
            lambda parsed: when(parsed[_UNREADABLE].isNull(), parsed).otherwise(
                corrupt_record
            ),
        )

    def parse_fields(raw_content: Column) -> Column:
        fields = [
            from_json(raw_content[f.name], f.dataType).alias(f.name) for f in metadata
        ]
        records = transform(raw_content[key], parse_record).alias(key)
        return when(raw_content.isNotNull(), struct(*fields, records))

    raw_schema = build_struct(
        **dict.fromkeys(metadata.names, TEXT), **{key: ArrayType(TEXT)}
    )
    return let_binding(_parse_content(body, page_format, raw_schema), parse_fields)
