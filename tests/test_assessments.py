"""Assessment rules on hand-built clicks; the emails are made up for the tests."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strideflow.operators import assessments as A
from strideflow.operators import sequence
from tests.builders import clicks_df


def _assessment(eid0, customer, aid, n, start=0.0, step=2.0):
    return [(eid0 + i, customer, aid, start + i * step, 1.0) for i in range(n)]


def test_completion_at_thirtieth_click(spark):
    rows = (_assessment(0, "u@example.com", "a29", 29) + _assessment(100, "u@example.com", "a30", 30, 1000)
            + _assessment(200, "u@example.com", "a31", 31, 2000))
    rows.append(rows[5])                                    # a resent copy counts once
    rows.append((999, "u@example.com", "a29", 4.01, 1.0))   # a double tap is a click like any other
    df = clicks_df(spark, rows)
    done = {r["assessment_id"]: r for r in A.completed_assessments(df).collect()}
    assert set(done) == {"a29", "a30", "a31"}
    assert (done["a31"]["completed_at"] - done["a31"]["started_at"]).total_seconds() == 58.0
    summary = {r["assessment_id"]: (r["clicks"], r["status"]) for r in A.assessment_summary(df).collect()}
    assert summary == {"a29": (30, "completed"), "a30": (30, "completed"), "a31": (31, "completed")}
    taps = A.double_taps(df).collect()
    assert [(r["event_id"], round(r["gap_ms"], 3)) for r in taps] == [(999, 10.0)]


def test_abandoned_assessment(spark):
    df = clicks_df(spark, _assessment(0, "v@example.com", "short", 29))
    assert A.completed_assessments(df).count() == 0
    assert A.assessment_summary(df).first()["status"] == "abandoned"


def test_eligibility_from_fourth_completion(spark):
    rows = []
    for cust, n in (("three@example.com", 3), ("four@example.com", 4), ("five@example.com", 5)):
        for j in range(n):
            # completions spread over several days exercise the carried count
            rows += _assessment(len(rows) + 1000 * j, cust, f"{cust}-{j}", 30, start=j * 90000.0)
    df = clicks_df(spark, rows)
    elig = A.eligible_assessments(A.completed_assessments(df)).collect()
    got = sorted((r["customer"], r["assessment_no"]) for r in elig)
    assert got == [("five@example.com", 4), ("five@example.com", 5), ("four@example.com", 4)]


def test_bucketed_scans_equal_plain_windows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}"
        rows.append((key, rnd.randint(0, 50), i, float(rnd.randint(-5, 5)) if rnd.random() > 0.2 else None))
    df = spark.createDataFrame(rows, "key string, day int, seq int, v double")
    bucket = F.col("day")
    order = ["day", "seq"]
    w = Window.partitionBy("key").orderBy(*order)
    plain = (df.withColumn("n", F.row_number().over(w))
             .withColumn("s", F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("p", F.lag("v").over(w))
             .withColumn("l", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    got = sequence.number_within(df, ["key"], bucket, order, "n")
    got = sequence.running_sum(got, ["key"], bucket, order, F.coalesce("v", F.lit(0.0)), "s")
    got = sequence.max_before(got, ["key"], bucket, order, "v", "m")
    got = sequence.previous_value(got, ["key"], bucket, order, "v", "p")
    got = sequence.last_known(got, ["key"], bucket, order, "v", "l")
    cols = ["key", "seq", "n", "s", "m", "p", "l"]
    assert sorted(tuple(r) for r in got.select(cols).collect()) == \
        sorted(tuple(r) for r in plain.select(cols).collect())


def test_rank_within_spreads_a_large_group(spark):
    rnd = random.Random(3)
    rows = [("big" if i % 3 else f"s{i % 7}", float(rnd.randint(0, 3)) if i % 11 else None, f"m{i:05d}")
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, score float, member string")
    ranked = sequence.rank_within(df, "k", [F.col("score").asc_nulls_last(), F.col("member").asc()], "rank", partitions=8)
    w = Window.partitionBy("k").orderBy(F.col("score").asc_nulls_last(), "member")
    plain = df.withColumn("rank", F.row_number().over(w) - 1)
    assert sorted(tuple(r) for r in ranked.select("k", "member", "rank").collect()) == \
        sorted(tuple(r) for r in plain.select("k", "member", "rank").collect())


def test_concurrency_and_quarantine(spark):
    rows = (_assessment(0, "c@example.com", "first", 30, start=0.0)
            + _assessment(100, "c@example.com", "second", 5, start=20.0)
            + _assessment(200, "c@example.com", "third", 5, start=500.0))
    rows += [(300, None, "x", 1.0, 1.0), (301, "q@example.com", None, 1.0, 1.0),
             (302, "q@example.com", "x", None, 1.0), (303, "q@example.com", "x", 5.0, -2.0),
             (304, "q@example.com", "x", 1.0, 40 * 86400.0)]
    df = clicks_df(spark, rows)
    conc = A.concurrent_assessments(A.assessment_summary(df)).collect()
    assert [r["assessment_id"] for r in conc] == ["second"]
    reasons = {r["event_id"]: r["reason"] for r in A.step_rejections(df).collect()}
    assert reasons == {300: "no_customer", 301: "no_assessment", 302: "no_ts", 303: "future_ts", 304: "stale_ts"}


def test_more_clicks_make_more_tasks(spark, monkeypatch):
    """Clicks made up for the test."""
    monkeypatch.setattr(A, "CLICKS_PER_TASK", 10)
    steps = clicks_df(spark, [(n, "t@example.com", f"a{n % 50}", float(n), 1.0) for n in range(200)])
    assert A.clicks(steps).rdd.getNumPartitions() == 21


def test_more_clicks_are_summed_up_in_more_tasks(spark, monkeypatch):
    """Clicks made up for the test, each sent twice."""
    monkeypatch.setattr(A, "CLICKS_PER_TASK", 10)
    rows = [(n, "t@example.com", f"a{n % 50}", float(n), 1.0) for n in range(200)]
    steps = clicks_df(spark, rows + rows)
    summary = A.assessment_summary(steps)
    assert summary.rdd.getNumPartitions() == 41
    assert [tuple(r) for r in summary.groupBy("clicks", "status").count().collect()] == [(4, "abandoned", 50)]
    times = ["customer", "assessment_id", "first_ts", "last_ts"]
    assert A.assessment_summary(steps, counted=False).exceptAll(summary.select(times)).isEmpty()
