"""The risk model learns a score that depends on step timings; inputs are made up for the test."""

import random

from pyspark.sql import functions as F

from strideflow.operators import model


def test_model_recovers_a_timing_signal_on_held_out_assessments(spark):
    rnd = random.Random(21)
    rows = []
    for i in range(1500):
        mean_gap = rnd.uniform(0.5, 4.0)
        sd = rnd.uniform(0.05, 1.0)
        rows.append((f"c{i % 300}@example.com", f"a{i}", 29 * mean_gap, mean_gap, sd, mean_gap + 2 * sd,
                     float(3.0 * mean_gap - 2.0 * sd + rnd.gauss(0, 0.2))))
    labelled = spark.createDataFrame(rows, "customer string, assessment_id string, duration_seconds double, "
                                           "mean_gap double, stddev_gap double, max_gap double, score double")
    labelled = labelled.withColumn("score", F.col("score").cast("float"))
    scored = model.fit_and_score(labelled)
    test = scored.where("split = 'test'")
    assert test.count() > 200
    mean = scored.where("split = 'train'").agg(F.avg("score")).first()[0]
    m = test.agg(F.avg((F.col("score") - F.col("prediction")) ** 2).alias("mse"),
                 F.avg((F.col("score") - F.lit(mean)) ** 2).alias("base")).first()
    assert m["mse"] < 0.1 * m["base"]


def test_scores_attributed_to_latest_completed_assessment(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2)
    completed = spark.createDataFrame(
        [("u@example.com", "a1", t0, t0 + dt.timedelta(minutes=2)),
         ("u@example.com", "a2", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2, minutes=2))],
        "customer string, assessment_id string, started_at timestamp, completed_at timestamp")
    events = spark.createDataFrame(
        [("u@example.com", 5.0, t0 + dt.timedelta(minutes=3)), ("u@example.com", 6.0, t0 + dt.timedelta(days=1)),
         ("u@example.com", 7.0, t0 + dt.timedelta(days=3)), ("u@example.com", 1.0, t0 - dt.timedelta(days=1))],
        "customer string, score float, risk_ts timestamp")
    intervals = spark.createDataFrame([("u@example.com", "a1", 1.0, 1.0, 1.0, 1.0), ("u@example.com", "a2", 1.0, 1.0, 1.0, 1.0)],
                                      "customer string, assessment_id string, duration_seconds double, mean_gap double, "
                                      "stddev_gap double, max_gap double")
    got = {r["assessment_id"]: r["score"] for r in model.labelled_assessments(intervals, completed, events).collect()}
    assert got == {"a1": 5.0, "a2": 7.0}
