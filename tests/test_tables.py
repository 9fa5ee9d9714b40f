"""Tests for warehouse tables: upserts, partition-level operations and write atomicity."""

import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_add, expr, lit, raise_error, when

from deskfunnel import Warehouse
from deskfunnel.schemas import DATE, LONG, TEXT, build_struct
from deskfunnel.sources.layouts import KEYS_PER_RANGE
from deskfunnel.sources.manifests import TableSpec
from tests.comparing import collect_sorted_rows

SPEC = TableSpec(
    "facts", build_struct(key=LONG, on=DATE, value=LONG), ("key",), dated_by="on"
)
MONDAY = date(2024, 9, 9)
TUESDAY = date(2024, 9, 10)
FRIDAY = date(2024, 9, 13)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.fixture
def facts(spark):
    def make_df(*rows):
        columns = {
            name: [row[i] for row in rows] for i, name in enumerate(SPEC.schema.names)
        }
        return spark.createDataFrame(pa.table(columns), SPEC.schema)

    return make_df


def test_read_raises_until_table_is_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create_if_absent().read().schema == SPEC.schema
    assert table.read().isEmpty()


def test_create_if_absent_preserves_existing_rows(table, facts):
    table.replace(facts((1, MONDAY, 10)))
    assert collect_sorted_rows(table.create_if_absent().read()) == [(1, MONDAY, 10)]


def test_random_upserts_and_deletes_match_reference_dict(
    spark, warehouse, table, facts, tmp_path
):
    rng = random.Random(0)
    keys = [None, *range(11)]

    def make_random_rows(value):
        days = [MONDAY, TUESDAY, FRIDAY, None]
        return {key: (key, rng.choice(days), value) for key in rng.sample(keys, 5)}

    expected = make_random_rows(0)
    facts(*expected.values()).write.parquet(str(tmp_path / "adopted"))
    table.create_if_absent(adopt=str(tmp_path / "adopted"))
    for step in range(1, 8):
        upserts, deletes = make_random_rows(step), make_random_rows(step)
        table.merge(facts(*upserts.values()), facts(*deletes.values()))
        expected = {
            key: row for key, row in expected.items() if key not in deletes
        } | upserts
        reopened_table = Warehouse(spark, warehouse.root).open("facts")
        assert collect_sorted_rows(reopened_table.read()) == collect_sorted_rows(
            facts(*expected.values())
        )

    partition_rows = [row for row in expected.values() if row[1] in (MONDAY, None)]
    assert collect_sorted_rows(table.read([MONDAY, None])) == collect_sorted_rows(
        facts(*partition_rows)
    )


def test_merge_rewrites_only_affected_partitions(table, facts):
    table.replace(facts((1, MONDAY, 10), (2, TUESDAY, 20), (3, FRIDAY, 30)))
    unaffected_files = table.read([FRIDAY]).inputFiles()

    table.merge(facts((1, TUESDAY, None)))

    assert collect_sorted_rows(table.read()) == [
        (1, TUESDAY, None),
        (2, TUESDAY, 20),
        (3, FRIDAY, 30),
    ]
    assert table.read([FRIDAY]).inputFiles() == unaffected_files
    written_dirs = {file.parent for file in Path(table.path).rglob("*.parquet")}
    active_dirs = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert set(map(Path, table.unused_folders())) == written_dirs - active_dirs


def test_merge_moves_rows_between_partitions_and_preserves_file_layout(table, facts):
    table.replace(
        facts((1, MONDAY, 10), (2, None, 20), (3, FRIDAY, 30), (None, MONDAY, 0))
    )
    unaffected_files = table.read([FRIDAY]).inputFiles()
    table.merge(facts((4, MONDAY, 40), (5, MONDAY, 50)))

    table.merge(
        facts(
            (1, TUESDAY, None), (2, TUESDAY, 21), (4, TUESDAY, 41), (None, TUESDAY, 1)
        )
    )

    assert dict(table.read([TUESDAY]).drop("on").collect()) == {
        1: None,
        2: 21,
        4: 41,
        None: 1,
    }
    assert collect_sorted_rows(table.read([MONDAY, FRIDAY, None])) == [
        (3, FRIDAY, 30),
        (5, MONDAY, 50),
    ]
    assert table.read([FRIDAY]).inputFiles() == unaffected_files
    assert all("/day=" in file for file in table.read().inputFiles())


def test_single_date_partition_is_written_by_multiple_tasks(spark, table):
    df = spark.range(400, numPartitions=4).toDF("key").withColumn("on", lit(MONDAY))
    table.replace(df, partition_count=1)
    assert len(table.read().inputFiles()) == 4


@pytest.mark.parametrize("mixed", [True, False])
def test_update_shuffles_only_when_files_span_many_dates(
    spark, table, tmp_path, monkeypatch, mixed
):
    monkeypatch.setattr("deskfunnel.sources.layouts.FEW_FILES", 0)
    num_tasks = spark.sparkContext.defaultParallelism
    date_col = date_add(
        lit(MONDAY), expr("key % 40" if mixed else "key DIV 200").cast("int")
    )
    df = (
        spark.range(100 * num_tasks, numPartitions=num_tasks)
        .toDF("key")
        .withColumn("on", date_col)
    )
    df.write.parquet(str(tmp_path / "adopted"))
    table.create_if_absent(adopt=str(tmp_path / "adopted"))

    table.update(lambda existing_df: existing_df.withColumn("value", lit(1)))

    assert len(table.read().inputFiles()) == (40 if mixed else num_tasks)
    assert table.read().filter("value = 1").count() == 100 * num_tasks


def test_replace_partitions_overwrites_or_clears_only_target_partitions(table, facts):
    table.replace(facts((1, MONDAY, 10), (2, TUESDAY, 20)))
    table.merge(facts((3, FRIDAY, 30), (4, MONDAY, 40)))

    table.replace_partitions(facts((5, MONDAY, 50), (6, FRIDAY, 60)), [MONDAY, TUESDAY])

    assert collect_sorted_rows(table.read()) == [(3, FRIDAY, 30), (5, MONDAY, 50)]


def test_rewrite_rejects_rows_outside_target_partitions(table, facts):
    table.replace(facts((1, MONDAY, 10), (2, TUESDAY, 20)))
    with pytest.raises(ValueError, match=str(TUESDAY)):
        table.rewrite(lambda df: df.withColumn("on", date_add("on", 1)), [MONDAY])
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged(table, facts):
    table.replace(facts((1, MONDAY, 10)))
    failing_col = when(col("key") > 2, raise_error("lost executor")).otherwise(0)
    df = (
        facts((2, MONDAY, 0), (3, FRIDAY, 0))
        .repartition(2)
        .withColumn("value", failing_col)
    )

    for write_fn in (table.replace, table.merge):
        with pytest.raises(Exception, match="lost executor"):
            write_fn(df)

    assert collect_sorted_rows(table.read()) == [(1, MONDAY, 10)]


def test_reads_have_snapshot_isolation(table, facts):
    table.replace(facts((1, MONDAY, 10)))
    snapshot_df = table.read()
    table.replace(facts((2, MONDAY, 20)))
    assert collect_sorted_rows(snapshot_df) == [(1, MONDAY, 10)]


def test_commit_based_on_stale_version_is_rejected(spark, warehouse, table, facts):
    table.replace(facts((1, MONDAY, 10)))

    def simulate_concurrent_write(df):
        Warehouse(spark, warehouse.root).table(SPEC).merge(facts((2, MONDAY, 20)))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(simulate_concurrent_write)
    assert table.read().count() == 2


def test_changed_since_returns_modified_partitions(table, facts):
    table.replace(facts((1, MONDAY, 10), (2, TUESDAY, 20), (3, FRIDAY, 30)))
    version = table.version
    assert table.changed_since(version) == set()

    table.merge(facts((1, TUESDAY, 11)), progress=7)
    assert table.changed_since(version) == {str(MONDAY), str(TUESDAY)}
    assert table.progress == 7


def test_range_partitioned_table_reads_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    spec = TableSpec(
        "ranged", build_struct(key=TEXT, value=LONG), ("key",), ranged_by="key"
    )
    keys = ["1", "2", f"A-{KEYS_PER_RANGE}", "9" * 30, "no number", None]
    table = warehouse.table(spec)
    table.replace(spark.createDataFrame([(key, 0) for key in keys], spec.schema))
    files_before = set(table.read().inputFiles())
    batch_df = spark.createDataFrame([("2", 1)], spec.schema)

    assert len(files_before) == 5
    assert len(table.look_up(batch_df, "key").inputFiles()) == 1
    assert collect_sorted_rows(table.look_up(batch_df, "key")) == [("2", 0)]
    table.merge(batch_df)
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert dict(table.read().collect()) == dict.fromkeys(keys, 0) | {"2": 1}
