"""Writing jobs and keyed upserts over the stored tables."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strideflow.operators import envelopes, profiles, risk
from strideflow.plans import jobs
from strideflow.sources import tables
from tests.frames import spark_rows


def test_profile_table_upserts_batches_and_replays(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    log = tables.change_log(spark, base)
    table = str(tmp_path / "profiles")
    early = log.where(F.col("offset") % 3 == 0)
    late = log.where(F.col("offset") % 3 != 0)
    jobs.merge_profile_records(spark, late, table)
    jobs.merge_profile_records(spark, early, table)
    jobs.merge_profile_records(spark, late, table)       # a replay changes nothing
    want = profiles.current_profiles(envelopes.profile_records(log))
    got = jobs.current_profile_table(spark, table)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_latest_risk_table_is_order_free(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    feed = tables.risk_feed(spark, base)
    table = str(tmp_path / "latest")
    for part in (feed.where("partition = 2"), feed.where("partition <> 2"), feed.where("partition = 0")):
        jobs.merge_risk_records(spark, part, table)
    want = risk.latest_per_customer(risk.valid_risk_events(feed))
    assert spark_rows(jobs.latest_risk_table(spark, table)) == spark_rows(want)


@pytest.mark.parametrize("merge,read,source", [
    (jobs.merge_profile_records, jobs.current_profile_table, tables.change_log),
    (jobs.merge_risk_records, jobs.latest_risk_table, tables.risk_feed)])
def test_a_merge_stopped_between_its_writes_can_be_repeated(spark, data_root, tmp_path, monkeypatch, merge, read, source):
    records = source(spark, f"{data_root}/sf0.001")
    parts = [records.where("partition = 0"), records.where("partition <> 0")]
    for batch in parts:
        merge(spark, batch, str(tmp_path / "whole"))
    merge(spark, parts[0], str(tmp_path / "stopped"))
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith("/applied"):
            raise OSError("stopped by the test")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(DataFrameWriter, "parquet", stop)
        merge(spark, parts[1], str(tmp_path / "stopped"))
    merge(spark, parts[1], str(tmp_path / "stopped"))
    assert spark_rows(read(spark, str(tmp_path / "stopped"))) == spark_rows(read(spark, str(tmp_path / "whole")))


def test_written_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    jobs.write_change_log_dedup(spark, base, str(tmp_path / "dedup"))
    jobs.write_change_log_quarantine(spark, base, str(tmp_path / "cq"))
    jobs.write_risk_quarantine(spark, base, str(tmp_path / "rq"))
    jobs.write_valid_risk_events(spark, base, str(tmp_path / "valid"))
    jobs.write_step_events_dedup(spark, base, str(tmp_path / "steps"))
    jobs.write_step_quarantine(spark, base, str(tmp_path / "sq"))
    jobs.write_profile_history(spark, base, str(tmp_path / "hist"))
    log = tables.change_log(spark, base)
    dedup = spark.read.parquet(str(tmp_path / "dedup"))
    assert dedup.count() == log.where("value is not null").select("value").distinct().count()
    assert set(dedup.columns) >= set(log.columns)
    assert spark.read.parquet(str(tmp_path / "cq")).count() + envelopes.profile_records(log).count() == log.count()
    feed = tables.risk_feed(spark, base)
    assert spark.read.parquet(str(tmp_path / "rq")).count() + spark.read.parquet(str(tmp_path / "valid")).count() == feed.count()
    steps = tables.step_events(spark, base)
    assert spark.read.parquet(str(tmp_path / "steps")).count() == steps.select("event_id").distinct().count()
    assert spark.read.parquet(str(tmp_path / "hist")).count() > 0
    assert spark.read.parquet(str(tmp_path / "sq")).count() >= 0
