"""Queries added beyond the service's feeds, checked against brute-force pandas versions."""

import datetime as dt

import numpy as np
import pandas as pd

from strideflow.operators import insights, profiles, scores
from strideflow.plans import assessments, combined, risk


def test_cadence_trend_matches_least_squares(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = combined.assessment_cadence_trend(spark, base).toPandas().set_index("customer")
    stats = assessments.step_interval_stats(spark, base).toPandas()
    done = assessments.completed_assessments(spark, base).toPandas()
    df = stats.merge(done, on=["customer", "assessment_id"])
    df["x"] = (df["completed_at"] - pd.Timestamp("1970-01-01")).dt.total_seconds() / 86400.0
    checked = 0
    for customer, g in df.groupby("customer"):
        if g["x"].nunique() < 2:
            assert customer not in got.index
            continue
        slope = np.polyfit(g["x"], g["mean_gap"], 1)[0]
        row = got.loc[customer]
        assert row["assessments"] == len(g)
        assert abs(row["gap_slope_per_day"] - slope) <= 1e-6 * max(1.0, abs(slope))
        checked += 1
    assert checked == len(got) > 0


def test_scored_assessments_match_an_as_of_lookup(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = combined.scored_assessments(spark, base).toPandas()
    done = assessments.completed_assessments(spark, base).toPandas()
    events = risk.risk_feed_dedup_batch(spark, base).toPandas()
    want = {}
    for customer, g in done.groupby("customer"):
        g = g.sort_values(["completed_at", "assessment_id"])
        ev = events[events["customer"] == customer].sort_values(["risk_ts", "score"])
        for _, e in ev.iterrows():
            before = g[g["completed_at"] <= e["risk_ts"]]
            if len(before):
                aid = before.iloc[-1]["assessment_id"]
                want.setdefault(aid, []).append(e["score"])
    assert len(got) == len(done)
    for _, r in got.iterrows():
        scores = want.get(r["assessment_id"], [])
        assert r["scores"] == len(scores)
        if scores:
            assert np.float32(r["score"]) == np.float32(scores[0])
        else:
            assert pd.isna(r["score"])


def test_forecast_uses_the_past_only_and_beats_the_last_score(spark):
    """Scores made up for the test vary at random around a level of each customer."""
    rng = np.random.default_rng(3)
    level = rng.normal(5, 3, 300)
    day = lambda d: dt.datetime(2026, 5, 1) + dt.timedelta(days=int(d))
    rows = [(f"c{c}", float(np.float32(level[c] + rng.normal(0, 2))), day(d)) for c in range(300) for d in range(0, 40, 5)]
    rows += [("single", 4.0, day(3)), ("future", 4.0, day(35))]
    events = spark.createDataFrame(rows, "customer string, score float, risk_ts timestamp")
    got = scores.forecast_next_score(events, "2026-06-01T00:00:00Z").toPandas().set_index("customer")
    assert len(got) == 301 and np.isfinite(got["forecast"]).all()
    future = {c: s for c, s, t in reversed(rows) if t >= day(31)}
    both = [c for c in got.index if c in future]
    error = lambda column: np.mean([abs(got.loc[c, column] - future[c]) for c in both])
    assert error("forecast") < 0.9 * error("last_score")
    past = scores.forecast_next_score(events.where("risk_ts < '2026-06-01'"), "2026-06-01T00:00:00Z").toPandas().set_index("customer")
    assert np.allclose(past["forecast"].loc[got.index], got["forecast"])


def test_person_graph_joins_spellings_and_phones(spark):
    """People made up for the test."""
    t = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame(
        [("Ann@x.org", "1", "1940", t, 0, 1), ("ann@x.org ", None, "1941", t, 0, 2), ("new@x.org", "1", "1940", t, 0, 3), ("bob@x.org", "", "1950", t, 0, 4)],
        "email string, phone string, birthYear string, timestamp timestamp, partition int, offset long")
    events = spark.createDataFrame([("ANN@x.org", 1.0, t), ("new@x.org", 2.0, t), ("bob@x.org\t", 3.0, t), ("eve@x.org", 4.0, t)],
                                   "customer string, score float, risk_ts timestamp")
    got = {r["customer"]: (r["person"], r["birthYear"]) for r in scores.person_graph(events, records, profiles.identity_clusters(records)).collect()}
    assert got == {"ANN@x.org": ("Ann@x.org", "1941"), "new@x.org": ("Ann@x.org", "1940"), "bob@x.org\t": ("bob@x.org", "1950")}


def test_a_score_goes_to_the_last_of_simultaneous_completions(spark):
    t = dt.datetime(2026, 3, 1)
    done = spark.createDataFrame([("a", i, t, t) for i in ("x1", "x3", "x2")], "customer string, assessment_id string, started_at timestamp, completed_at timestamp")
    events = spark.createDataFrame([("a", 1.0, t)], "customer string, score float, risk_ts timestamp")
    got = {r["assessment_id"]: r["scores"] for r in insights.scored_assessments(done, events).collect()}
    assert got == {"x1": 0, "x2": 0, "x3": 1}
