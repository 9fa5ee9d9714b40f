"""Read and write responses as JSON Lines files, partitioned by request parameters.

    entity_type=Order/performer_type=User/*.json     audit log
    banned=false/*.json                              user directory

The readers return the schemas of the landed page tables, so every job accepts either format. A
file's modification time, in UTC, is used as its fetch time. Pages with the same fetch time are
ordered by page number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get_json_object,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    shiftleft,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from deskfunnel import schemas
from deskfunnel.functions.times import to_utc
from deskfunnel.schemas import ENTRY_KEYS, select_fields
from deskfunnel.sources.inputs import FILES_PER_BATCH
from deskfunnel.sources.pages import LOG_PAGE, USER_PAGE

_DIGEST_BITS = 40
_LOG_LINE_SCHEMA = select_fields(schemas.LOG_PAGES, "body", *LOG_PAGE.page_columns)


def read_log_pages(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Read audit-log responses. With `whole_files`, each file is one response, even if multiline."""
    return _to_log_pages(
        spark.read.schema(_LOG_LINE_SCHEMA).text(path, wholetext=whole_files)
    )


def stream_log_pages(
    spark: SparkSession,
    path: str,
    whole_files: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Streaming version of `read_log_pages` that picks up new files as they land."""
    reader = spark.readStream.schema(_LOG_LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _to_log_pages(reader.text(path, wholetext=whole_files))


def read_user_pages(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Read user-directory responses.

    The responses contain no page number, so the first number in the file name is used.
    """
    schema = select_fields(schemas.USER_PAGES, "body", *USER_PAGE.page_columns)
    lines = spark.read.schema(schema).text(path, wholetext=whole_files)
    page_num = regexp_substr("_metadata.file_name", lit("[0-9]+")).try_cast("int")
    return _add_landing_metadata(lines, coalesce(page_num, lit(0))).to(
        schemas.USER_PAGES
    )


def entry_json() -> Column:
    """Serialize a parsed audit entry to the JSON format used in responses."""
    entry = struct(*[col(name).alias(key) for name, key in ENTRY_KEYS.items()])
    return to_json(entry, {"ignoreNullFields": "false"})


def write_log_pages(paginated_entries: DataFrame, path: str, page_size: int) -> None:
    """Write entries as paginated responses to the new directory `path`.

    Each row must have `entry` (as JSON), `entity_type`, `performer_type`, `page_number`,
    `entry_no`, `items_count` and `pages_count`. Each aggregation group holds at most one page.
    """
    pages = paginated_entries.groupBy(
        "page_number", *LOG_PAGE.page_columns, "items_count", "pages_count"
    ).agg(sort_array(collect_list(struct("entry_no", "entry"))).alias("placed"))
    page_info = struct(
        col("items_count").alias("itemsCount"),
        lit(page_size).alias("pageSize"),
        col("page_number").alias("pageNumber"),
        col("pages_count").alias("pagesCount"),
    )
    body = concat(
        lit('{"data":{"logsFetcher":{"log":['),
        array_join("placed.entry", ","),
        lit('],"pageInfo":'),
        to_json(page_info),
        lit("}}}"),
    )
    pages.select(body, *LOG_PAGE.page_columns).write.partitionBy(
        *LOG_PAGE.page_columns
    ).text(path)


def _to_log_pages(lines: DataFrame) -> DataFrame:
    page_num = get_json_object(
        "body", "$.data.logsFetcher.pageInfo.pageNumber"
    ).try_cast("int")
    pages = _add_landing_metadata(lines, coalesce(page_num, lit(0))).withColumns(
        {
            "load_id": xxhash64(regexp_replace("_metadata.file_path", "[^/]*$", "")),
            "start_date": lit(None),
            "end_date": lit(None),
        }
    )
    return pages.to(schemas.LOG_PAGES)


def _add_landing_metadata(lines: DataFrame, page_num: Column) -> DataFrame:
    digest = pmod(xxhash64("_metadata.file_path", "body"), lit(1 << _DIGEST_BITS))
    pages = lines.withColumn("page_number", page_num)
    return pages.withColumns(
        {
            "page_id": shiftleft(col("page_number").cast("long"), _DIGEST_BITS)
            + digest,
            "fetched_at": to_utc(col("_metadata.file_modification_time")),
            "http_status": lit(200),
        }
    )
