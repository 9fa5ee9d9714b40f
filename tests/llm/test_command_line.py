"""Tests for running a single corpus query from the command line."""

from pathlib import Path

from deskfunnel.llm.__main__ import main


def test_query_writes_result_and_cleans_up_checkpoints(spark, data_root, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))

    main(["near_duplicates", str(data_root / "sf0.001"), str(tmp_path / "groups")])

    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
    assert spark.read.parquet(str(tmp_path / "groups")).count() == 200
