"""Tests that streaming results are independent of batching, input order, restarts and replays."""

import random
import re
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskfunnel import Warehouse
from deskfunnel.sources.inputs import stream_table
from deskfunnel.sources.layouts import KEYS_PER_RANGE
from deskfunnel.streaming.queries import STREAM_JOBS
from tests.builders import (
    NEXT_MORNING,
    NOON,
    make_arrow_table,
    delivery,
    entry,
    make_log_row,
    snapshot,
)
from tests.comparing import assert_matches_spec, collect_sorted_rows
from tests.faults import stop_at_commit

# Job name -> (query that defines the expected result, last table each micro-batch commits to).
JOBS = {
    "incremental_load": ("incremental_load", "logs"),
    "scoreboard": ("stream_agent_kpis", "scoreboard_entries"),
    "hourly_funnel": ("stream_hourly_funnel", "hourly_funnel"),
    "order_state": ("stream_order_state", "current_orders"),
    "sessions": ("stream_agent_sessions", "session_edits"),
    "shipments": ("stream_approval_to_shipment", "shipment_moves"),
    "intake_timeouts": ("stream_intake_timeouts", "intake_clock"),
}
FAILURE_POINTS = [(name, table) for name, (_, table) in JOBS.items()] + [
    ("intake_timeouts", "intake_moves")
]


class StreamingJobHarness:
    """Writes input files to a landing directory and runs a job with one file per micro-batch."""

    def __init__(self, name: str, warehouse: Warehouse, input_dir: Path):
        self.job = STREAM_JOBS[name]
        self.warehouse = warehouse
        self.folder = input_dir
        self.landing = input_dir / f"{self.job.reads}.parquet"
        self.landing.mkdir()

    def land(self, arrow_table) -> None:
        pq.write_table(
            arrow_table, self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )

    def run(self, *rows: dict):
        if rows:
            self.land(make_arrow_table(self.job.reads, list(rows)))
        spark = self.warehouse.spark
        stream_df = stream_table(
            spark, str(self.folder), self.job.reads, files_per_batch=1
        )
        return self.job(Warehouse(spark, self.warehouse.root)).run(stream_df)


def test_every_job_is_covered():
    assert JOBS.keys() == STREAM_JOBS.keys()


@pytest.mark.parametrize(("name", "table"), FAILURE_POINTS)
def test_out_of_order_batches_match_spec_after_failures(
    spark, awkward_dir, dense_sample, tmp_path, name, table
):
    query_name, _ = JOBS[name]
    harness = StreamingJobHarness(
        name, Warehouse.temporary(spark, awkward_dir), tmp_path
    )
    source_table = pq.read_table(f"{awkward_dir}/{harness.job.reads}.parquet")
    shuffled_indices = random.Random(1).sample(
        range(source_table.num_rows), source_table.num_rows
    )

    harness.land(source_table.take(shuffled_indices[0::3]))
    harness.run()
    harness.land(source_table.take(shuffled_indices[1::3]))
    harness.land(source_table.take(shuffled_indices[2::3]))
    for after_commit in (False, True):
        injected_failure = stop_at_commit(table, after=after_commit)
        with injected_failure, pytest.raises(
            StreamingQueryException, match="InjectedStop"
        ):
            harness.run()

    assert_matches_spec(harness.run(), query_name, awkward_dir)


def test_correction_reattributes_revenue_and_stale_version_is_ignored(
    warehouse, tmp_path
):
    def make_version(delivery_id, responsible_id, total):
        change_entry = entry(
            "a", new=snapshot(100, 3, total, responsible=[responsible_id])
        )
        return delivery(
            delivery_id,
            change_entry,
            received_at=NEXT_MORNING + timedelta(hours=delivery_id),
        )

    harness = StreamingJobHarness("scoreboard", warehouse, tmp_path)
    harness.run(make_version(2, responsible_id=1, total=0.1))
    harness.land(
        make_arrow_table(
            "order_changes", [make_version(3, responsible_id=2, total=700)]
        )
    )
    scoreboard_df = harness.run(make_version(1, responsible_id=3, total=900))

    assert collect_sorted_rows(
        scoreboard_df.select("user_id", "transitions", "approved_revenue")
    ) == [(2, 1, 7.0)]


def test_large_totals_are_aggregated_and_retracted_without_rounding_error(
    warehouse, tmp_path
):
    def make_approval(delivery_id, entry_id, total):
        change_entry = entry(entry_id, new=snapshot(100, 3, total))
        return delivery(
            delivery_id,
            change_entry,
            received_at=NEXT_MORNING + timedelta(hours=delivery_id),
        )

    harness = StreamingJobHarness("scoreboard", warehouse, tmp_path)
    scoreboard_df = harness.run(
        make_approval(1, "a", 1e30),
        make_approval(2, "b", 3.3e29),
        make_approval(3, "c", 150),
    )
    assert scoreboard_df.first().approved_revenue == pytest.approx(1.33e28)
    harness.land(make_arrow_table("order_changes", [make_approval(4, "a", 100)]))
    assert harness.run(make_approval(5, "b", 50)).first().approved_revenue == 3.0


@pytest.mark.parametrize(
    ("name", "table"),
    [("order_state", "current_orders"), ("intake_timeouts", "intake_moves")],
)
def test_updating_old_order_skips_unaffected_state_partitions(
    warehouse, tmp_path, name, table
):
    def make_change(change_id, order_id):
        if name == "order_state":
            return delivery(change_id, entry(str(change_id), new=snapshot(order_id, 3)))
        return make_log_row(change_id, 4, 3, order_id=order_id)

    harness = StreamingJobHarness(name, warehouse, tmp_path)
    harness.run(*[make_change(i, i * KEYS_PER_RANGE) for i in range(4)])
    files_before = set(warehouse.open(table).read().inputFiles())
    unaffected_files = {
        file for file in files_before if re.search("key_range=[12]/", file)
    }
    # Corrupt the unaffected partitions' files so that any micro-batch that reads them fails.
    for file in unaffected_files:
        Path(urlparse(file).path).write_bytes(b"spoiled")

    harness.run(make_change(8, 0), make_change(9, 3 * KEYS_PER_RANGE))
    assert len(unaffected_files) == 2
    assert (
        files_before & set(warehouse.open(table).read().inputFiles())
        == unaffected_files
    )


def test_late_edit_merges_two_sessions(warehouse, tmp_path):
    def make_edit(minute):
        return delivery(
            minute, entry(str(minute), createdAt=str(NOON + timedelta(minutes=minute)))
        )

    harness = StreamingJobHarness("sessions", warehouse, tmp_path)
    assert harness.run(make_edit(0), make_edit(60)).count() == 2
    assert collect_sorted_rows(harness.run(make_edit(30), make_edit(60))) == [
        (1, NOON, NOON + timedelta(hours=1), 3)
    ]


def test_late_update_does_not_restore_deleted_order(warehouse, tmp_path):
    harness = StreamingJobHarness("order_state", warehouse, tmp_path)
    harness.run(delivery(1, entry("b", action="DELETE", new=None)))
    assert harness.run(delivery(2, entry("a"))).isEmpty()


def test_shipment_replaces_unmatched_approval_row(warehouse, tmp_path):
    harness = StreamingJobHarness("shipments", warehouse, tmp_path)
    assert collect_sorted_rows(
        harness.run(make_log_row("a", 4, 3)).select("shipment_id")
    ) == [(None,)]

    matched_df = harness.run(
        make_log_row("just", 3, 11, minute=1440),
        make_log_row("late", 3, 11, minute=1440.01),
    )
    assert collect_sorted_rows(matched_df.select("shipment_id", "wait_seconds")) == [
        ("just", 86_400.0)
    ]


def test_other_order_advances_event_time_and_late_row_retracts_alert(
    warehouse, tmp_path
):
    harness = StreamingJobHarness("intake_timeouts", warehouse, tmp_path)
    assert harness.run(
        make_log_row("lead", None, 10), make_log_row(1, 4, 3, minute=1440, order_id=2)
    ).isEmpty()
    assert collect_sorted_rows(
        harness.run(make_log_row(2, 3, 11, minute=1441, order_id=2)).select("id")
    ) == [("lead",)]
    assert harness.run(make_log_row(3, 10, 4, minute=5)).isEmpty()
