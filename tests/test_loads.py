"""Clean loads: every input row accounted for, and nothing loaded twice."""

from strideflow.plans import loads
from strideflow.sources import tables, versioned
from tests.frames import spark_rows


def _tables(spark, base, folder, part):
    """The stored topics and clicks, or about half of them."""
    for name in ("change_log", "risk_feed", "step_events"):
        key = "event_id" if name == "step_events" else "offset"
        tables.load_table(spark, base, name).where(f"{part} or {key} % 2 = 0").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_repeated_and_growing_loads(spark, data_root, tmp_path):
    base, out = f"{data_root}/sf0.001", str(tmp_path / "clean")
    whole, half = _tables(spark, base, tmp_path / "whole", "true"), _tables(spark, base, tmp_path / "half", "false")
    loads.load_clean_tables(spark, half, out)
    account = loads.load_clean_tables(spark, whole, out).collect()
    assert len(versioned.versions(spark, out)) == 2
    again = loads.load_clean_tables(spark, whole, out).collect()
    assert sorted(again) == sorted(account) and len(versioned.versions(spark, out)) == 2
    loads.load_clean_tables(spark, whole, str(tmp_path / "at-once"))
    for name, (source, ids, _) in loads.CLEAN_TABLES.items():
        for part in (name, f"{name}_quarantine"):
            rows = versioned.read_all(spark, out, part)
            assert spark_rows(rows) == spark_rows(versioned.read_all(spark, str(tmp_path / "at-once"), part))
            assert rows.select(*ids).distinct().count() == rows.count()
        assert sum(r["records"] for r in account if r["source"] == source) == tables.load_table(spark, base, source).count()


def test_versions_take_less_disk_than_plain_tables(spark, tmp_path):
    rows = spark.range(50000).selectExpr("id", "concat('person', hash(id) % 9000, '@example.com') as customer").coalesce(1)
    versioned.write_next(spark, str(tmp_path / "table"), {"clicks": rows})
    rows.write.parquet(str(tmp_path / "plain"))
    size = lambda folder: sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file())
    assert size(tmp_path / "table") < 0.8 * size(tmp_path / "plain")
    assert spark_rows(versioned.read_latest(spark, str(tmp_path / "table"), "clicks")) == spark_rows(rows)
