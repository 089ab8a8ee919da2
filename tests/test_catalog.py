"""The command-line catalog lists every query once and runs one end to end."""

from strideflow import __main__ as cli
from strideflow.catalog import QUERIES
from strideflow.plans import reference


def test_catalog_covers_reference_sql():
    assert set(reference.names()) <= set(QUERIES)


def test_cli_runs_a_query(spark, data_root, tmp_path):
    out = str(tmp_path / "feed")
    assert cli.main(["run", "risk_score_feed", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_root}/sf0.001/risk_feed.parquet").count()
