"""End-to-end CLI tests, from arguments to output files. All input data is synthetic."""

import inspect
from pathlib import Path

import pytest

from deskfunnel.catalog import QUERIES
from deskfunnel.cli import main
from deskfunnel.cli.analyses import ANALYSES
from deskfunnel.cli.commands import COMMANDS
from deskfunnel.operators.report import REPORT_LABELS
from tests.builders import entry, log_body, person, user_body
from tests.comparing import assert_matches_spec, collect_sorted_rows


@pytest.fixture
def run(spark, warehouse, awkward_dir):
    def run_command(line: str) -> None:
        main(
            [*line.replace("DATA", awkward_dir).split(), "--warehouse", warehouse.root]
        )

    return run_command


def test_individual_commands_match_nightly_run(
    spark, run, awkward_dir, tmp_path, capsys
):
    run(
        "init --adopt-logs DATA/stored_logs.parquet --adopt-users DATA/stored_users.parquet"
    )
    run("sync-users --user-pages DATA/user_pages.parquet")
    run("load-human --log-pages DATA/log_pages.parquet --start 2024-09-12")
    run(
        "load-automation --log-pages DATA/log_pages.parquet --start 2024-09-12 --end 2024-09-13"
    )
    run(f"report --out {tmp_path}/report")

    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert report_df.columns == list(REPORT_LABELS.values())
    assert_matches_spec(
        report_df.toDF(*REPORT_LABELS), "daily_load_and_report", awkward_dir
    )

    run("tidy logs")
    assert "/logs/data/" in capsys.readouterr().out


def test_refresh_from_json_files_prints_report(run, tmp_path, capsys):
    files = {
        "log/entity_type=Order/performer_type=User/1.json": log_body([entry("a")]),
        "users/banned=false/1.json": user_body([person("1", "Ёлка")]),
        "settings.json": '{"money_divisor": 8}',
    }
    for relative_path, content in files.items():
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text(content)

    page_args = f"--log-pages {tmp_path}/log --user-pages {tmp_path}/users --page-format json-files"
    run(f"refresh {page_args} --start 2024-09-12 --settings {tmp_path}/settings.json")

    stdout = capsys.readouterr().out
    assert "Ср.чек" in stdout and "Ёлка" in stdout and "12.5" in stdout


def test_json_page_stream_resumes_with_new_files(run, warehouse, tmp_path):
    partition_dir = tmp_path / "log" / "entity_type=Order" / "performer_type=User"
    partition_dir.mkdir(parents=True)
    for page_number, entry_ids in [(1, ["a", "b"]), (2, ["b", "c"])]:
        entries = [entry(entry_id, duration=page_number) for entry_id in entry_ids]
        (partition_dir / f"{page_number}.json").write_text(
            log_body(entries, pageNumber=page_number)
        )
        run(f"stream incremental_load --data {tmp_path}/log --page-format json-lines")

    assert collect_sorted_rows(warehouse.read_logs().select("id", "duration")) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_fetch_to_report_end_to_end(spark, run, warehouse, tmp_path):
    log_dir = tmp_path / "log"
    users_dir = tmp_path / "users"
    date_args = "--start 2024-09-11 --end 2024-09-13"
    main(
        f"fetch --source tests.flaky_crm:flaky --landing {log_dir} {date_args}".split()
    )
    main(f"fetch-users --source tests.flaky_crm:flaky --landing {users_dir}".split())
    for attempt, expected in enumerate([[(2, "ok"), (2, "ok")], []]):
        output_path = f"{tmp_path}/refetch-{attempt}"
        main(
            f"refetch --source tests.flaky_crm:repaired --landing {log_dir} --out {output_path}".split()
        )
        assert (
            collect_sorted_rows(
                spark.read.parquet(output_path).select("page_number", "outcome")
            )
            == expected
        )

    run(f"nightly --log-pages {log_dir} --user-pages {users_dir} {date_args}")

    assert collect_sorted_rows(
        warehouse.open("report").read().select("Имя", "Апрув")
    ) == [("Ann", 12)]
    assert warehouse.read_users().count() == 4
    assert (
        collect_sorted_rows(warehouse.quarantine.read().select("reason"))
        == [("http_error",)] * 2
    )


@pytest.mark.parametrize("name", ["department_rollup", "status_catalog"])
def test_analysis_writes_warehouse_table(run, warehouse, awkward_dir, name):
    run(
        "init --adopt-logs DATA/stored_logs.parquet --adopt-users DATA/stored_users.parquet"
    )
    run(f"analyse {name}")
    assert_matches_spec(warehouse.open(name).read(), name, awkward_dir)


def test_analyses_are_named_queries_requiring_only_warehouse_tables():
    for name, analysis in ANALYSES.items():
        parameters = inspect.signature(analysis).parameters.values()
        assert name in QUERIES
        assert {param.name for param in parameters if param.default is param.empty} <= {
            "logs",
            "users",
        }


def test_forecast_covers_one_week_from_start_date(run, warehouse):
    run("init --adopt-logs DATA/stored_logs.parquet")
    run("forecast --start 2024-09-12")
    hours = sorted(
        row.hour_start for row in warehouse.open("workload_forecast").read().collect()
    )
    assert (str(hours[0]), len(hours)) == ("2024-09-12 00:00:00", 168)


def test_planning_commands_write_output_tables(run, warehouse):
    run("init --adopt-logs DATA/stored_logs.parquet")
    run("staffing --start 2024-09-13 --answer-share 0.95")
    run("shared-revenue --labels a b c d e f g h")
    run("reassign --user-records DATA/user_records.parquet")
    run("archive --cutoff 2024-09-12")

    service_levels = [
        row.service_level for row in warehouse.open("staffing_plan").read().collect()
    ]
    assert len(service_levels) == 168 and min(service_levels) >= 0.95
    assert warehouse.open("shared_revenue").read().columns == list("abcdefgh")
    assert warehouse.open("reassignments").version and warehouse.open("archive").version


def test_page_command_paginates_feed_by_number_and_size(spark, awkward_dir, tmp_path):
    feed_args = f"--feed {awkward_dir}/order_changes.parquet --start 2024-09-12"
    main(f"page {feed_args} --page 3 --page-size 2 --out {tmp_path}/page".split())
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/page").select("feed_no")
    ) == [(5,), (6,)]


def test_trained_model_scores_later_day(spark, run, tmp_path):
    run("init --adopt-logs DATA/stored_logs.parquet")
    run(f"train leads --model {tmp_path}/model --start 2024-09-01 --end 2024-09-12")
    run(
        f"score leads --model {tmp_path}/model --start 2024-09-12 --out {tmp_path}/scores"
    )
    assert {
        row.at.day for row in spark.read.parquet(f"{tmp_path}/scores").collect()
    } == {12}


@pytest.mark.parametrize("name", ["status_catalog", "stream_agent_kpis"])
def test_query_writes_result_and_cleans_up_temp_files(
    spark, awkward_dir, tmp_path, name
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))

    main(f"query {name} --data {awkward_dir} --out {tmp_path}/result".split())

    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
    assert_matches_spec(spark.read.parquet(f"{tmp_path}/result"), name, awkward_dir)


def test_named_query_accepts_custom_dates(spark, awkward_dir, tmp_path):
    line = f"query filter_fetch_window --data {awkward_dir} --start 2024-09-03 --out {tmp_path}/r"
    main(line.split())
    days = {
        row.created_at[:10] for row in spark.read.parquet(f"{tmp_path}/r").collect()
    }
    assert days == {"2024-09-03"}


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("report", "no table"),
        ("rebuild --feed DATA/nothing --start 2024-09-12", "does not exist"),
        ("show nothing", "no table nothing"),
        ("backfill --feed DATA/order_changes.parquet --strict", "in order_changes"),
        ("screen --log-pages DATA/log_pages.parquet --strict", "in log_pages"),
    ],
)
def test_expected_failures_exit_with_error_message(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)


def test_end_date_before_start_date_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("reattribute --start 2024-09-12 --end 2024-09-01")
    assert "before its start" in capsys.readouterr().err


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_readme_mentions_every_command_and_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    jobs = [
        name for name, query in QUERIES.items() if ".steps." not in query.__module__
    ]
    assert [name for name in [*COMMANDS, *jobs] if name not in readme] == []
