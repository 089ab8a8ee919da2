"""Profile state, history, clusters and the sketches; emails are made up for the tests."""

import datetime as dt
import math
import random

from strideflow.config import checkpoint_root
from strideflow.functions.text import email_norm
from strideflow.operators import profiles
from strideflow.operators.upsert import upsert_latest
from strideflow.plans import  reference
from tests.frames import spark_rows

T0 = dt.datetime(2026, 3, 2)
SCHEMA = ("partition int, offset bigint, timestamp timestamp, set_key string, customerName string, "
          "email string, phone string, birthDay string, birthYear string")


def _records(spark, rows):
    data = [(p, o, T0 + dt.timedelta(minutes=m), "Customer", n, e, ph, b, None if b is None else b.split("-")[0])
            for p, o, m, n, e, ph, b in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_current_profile_upsert_is_order_free_and_idempotent(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 2), i, rnd.randint(0, 500), f"N{i % 7}", f"e{rnd.randint(0, 20)}@example.com",
             f"555{rnd.randint(0, 3)}", f"19{rnd.randint(10, 99)}-01-02") for i in range(300)]
    records = _records(spark, rows)
    whole = profiles.current_profiles(records)
    # three batches in shuffled order, with a replay of the first batch at the end
    checkpoint_root(spark)
    batches = records.randomSplit([1.0, 1.0, 1.0], seed=11)
    state = ledger = None
    for b in [batches[2], batches[0], batches[1], batches[0]]:
        state, ledger = profiles.merge_profiles(state, ledger, b)
        state, ledger = state.checkpoint(), ledger.checkpoint()
    assert spark_rows(state.select(*whole.columns)) == spark_rows(whole)


def test_upsert_replacing_whole_record_with_nulls(spark):
    df = spark.createDataFrame([("k", 1, None, 1), ("k", 2, "x", 2), ("k", 3, None, 3)],
                               "key string, t int, v string, id int")
    state, ledger = upsert_latest(None, None, df.where("t < 3"), "key", ["t"], ["v"], ["id"], "n")
    state, ledger = upsert_latest(state, ledger, df, "key", ["t"], ["v"], ["id"], "n")
    r = state.first()
    assert (r["v"], r["t"], r["n"]) == (None, 3, 3)


def test_history_versions(spark):
    rows = [(0, 1, 0, "A", "h@example.com", "1", "1950-01-01"), (0, 2, 5, "A", "h@example.com", "1", "1950-01-01"),
            (0, 3, 9, "A", "h@example.com", "2", "1950-01-01"), (0, 4, 12, "A", "h@example.com", None, "1950-01-01"),
            (0, 5, 15, "A", "h@example.com", None, "1950-01-01")]
    hist = profiles.profile_history(_records(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["phone"]) for r in hist] == [(1, "1"), (2, "2"), (3, None)]
    assert hist[0]["valid_to"] == hist[1]["valid_from"] and hist[-1]["valid_to"] is None


def _brute_clusters(emails_phones):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for e, _ in emails_phones:
        parent.setdefault(e, e)
    by_key = {}
    for e, ph in emails_phones:
        by_key.setdefault("n:" + e.strip(" \t\r\n").lower(), []).append(e)
        if ph:
            by_key.setdefault("p:" + ph, []).append(e)
    for group in by_key.values():
        for other in group[1:]:
            union(group[0], other)
    roots = {e: find(e) for e in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return sorted((e, r, sizes[r]) for e, r in roots.items())


def test_identity_clusters_match_union_find(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(400):
        base = f"p{rnd.randint(0, 150)}@example.com"
        email = rnd.choice([base, base.upper(), base + " ", "\t" + base])
        phone = rnd.choice([None, "", f"555{rnd.randint(0, 120):04d}"])
        rows.append((0, i, i, "N", email, phone, "1950-01-01"))
    # a chain linked alternately by phone and by normal form
    for j in range(12):
        rows.append((1, j, j, "N", f"chain{j // 2}@example.com" + (" " if j % 2 else ""), f"chainphone{(j + 1) // 2}", "1950-01-01"))
    records = _records(spark, rows)
    got = sorted(tuple(r) for r in profiles.identity_clusters(records).collect())
    assert got == _brute_clusters([(r[4], r[5]) for r in rows])


def _valid_sql():
    return reference.reference_sql("risk_events_valid").split("\n", 1)[1]


def test_email_collisions_and_conflicts(spark):
    rows = [(0, 1, 0, "A", "Ann@example.com", "1", "1950-01-01"), (0, 2, 1, "A", "ann@example.com ", "1", "1950-01-01"),
            (0, 3, 2, "B", "Ann@example.com", "1", "1950-01-01"), (0, 4, 3, "A", "solo@example.com", "1", "1950-01-01")]
    records = _records(spark, rows)
    coll = profiles.email_case_collisions(records).collect()
    assert [(r["norm"], r["variants"], r["emails"]) for r in coll] == \
        [("ann@example.com", 2, ["Ann@example.com", "ann@example.com "])]
    conf = profiles.profile_conflicts(records).collect()
    assert [(r["email"], r["profiles"], r["records"]) for r in conf] == [("Ann@example.com", 2, 2)]


def test_identity_clusters_on_stored_tables(spark, data_root):
    from strideflow.operators import envelopes
    from strideflow.sources import tables

    records = envelopes.profile_records(tables.change_log(spark, f"{data_root}/sf0.01"))
    pairs = [(r["email"], r["phone"]) for r in records.select("email", "phone").collect()]
    got = sorted(tuple(r) for r in profiles.identity_clusters(records).collect())
    assert got == _brute_clusters(pairs)
    assert any(size > 1 for _, _, size in got)


def test_identity_clusters_follow_long_chains(spark):
    """300 made-up emails, each sharing a phone with the next one only."""
    rows = [(f"p{k:03d}@example.com", f"555{k // 2 if side else 900 + (k + 1) // 2}") for k in range(300) for side in (0, 1)]
    out = profiles.identity_clusters(spark.createDataFrame(rows, "email string, phone string")).collect()
    assert {(r["cluster_id"], r["cluster_size"]) for r in out} == {("p000@example.com", 300)}


def test_emails_are_lower_cased_letter_by_letter(spark):
    df = spark.createDataFrame([("ΝΙΚΟΣ@x.gr ",), ("νικοσ@x.gr",), ("İ@x.tr",), (None,)], "email string")
    assert [r[0] for r in df.select(email_norm("email")).collect()] == ["νικοσ@x.gr", "νικοσ@x.gr", "i@x.tr", None]
