"""The conversation trie against rebuilt texts. All turns are made up for the tests."""

import collections
import hashlib
import random
import zlib

from pyspark.sql import functions as F

from strideflow.llm import trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(turns, branches):
    stored = collections.defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            stored[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    stored = {c: [(r, t) for _, r, t in sorted(rows)] for c, rows in stored.items()}
    members = collections.defaultdict(list)
    rebuilt = {}
    for c, own in stored.items():
        base, head = branches.get(c, (c, 0))
        rebuilt[c] = stored.get(base, [])[:head] + own[head:]
        for d in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:d])].append(c)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(n for n, _ in below) or 1, saved + sum(s for _, s in below))
    out = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        out[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *totals[node],
                                      hashlib.sha256(ends.encode()).hexdigest())
    return out


def check(spark, rows, branches):
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    plan = spark.createDataFrame([(c, b, h) for c, (b, h) in branches.items()], "conv_id long, base_id long, head long")
    found = trie.prefix_trie(turns, plan).collect()
    got = {(r["conv_id"], r["depth"]): tuple(r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
           for r in found}
    assert len(got) == len(found)
    assert got == brute_force(rows, branches)
    return found


def _talk(rng, convs):
    rows = []
    for c in convs:
        for turn in range(rng.randrange(1, 9)):
            rows.append((c, turn, ["user", "assistant"][turn % 2], rng.choice(["yes", "no", "ünsure " * 3, None]), "clash"))
    return rows


def test_trie_matches_rebuilt_texts(spark):
    rng = random.Random(1)
    rows = _talk(rng, [c for c in range(60) if c != 10])
    rows += [(70, None, None, None, None), (70, None, None, "first"), (70, 2, "user", "same"), (70, 2, "user", "same"), (None, 0, "user", "lost")]
    rows = [(*r, None)[:5] for r in rows]
    branches = {c: (c - c % 5, zlib.crc32(str(c).encode()) % 9) for c in [*range(60), 70]}
    found = check(spark, rows, branches)
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for r in found:  # the turn that a node refers to is the last one of its prefix
        if r["depth"]:
            own = sorted((t for t in rows if t[0] == r["turn_conv_id"]), key=order)
            assert len(own) >= r["turn_place"] > 0


def test_long_conversations_are_taken_in_buckets(spark, monkeypatch):
    monkeypatch.setattr(trie, "BUCKET_TURNS", 4)
    monkeypatch.setattr(trie, "LIST_BITS", 1)
    rows = [(c, turn, "user", str(turn % 3), None) for c in range(9) for turn in range(40 + c % 4)]
    check(spark, rows, {c: (0, 30) for c in range(5, 9)})


def test_colliding_products_are_found_out(spark, monkeypatch):
    """All turns have one hash at first, so that unlike prefixes share products until the seed changes."""
    whole = trie.Products.turn
    monkeypatch.setattr(trie.Products, "turn", lambda self, k: whole(self, k) if self.seed else F.lit(1))
    rows = [(c, turn, "user", str(c % 3), None) for c in range(6) for turn in range(3)]
    check(spark, rows, {})


def test_no_turns_give_no_nodes(spark):
    turns = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(turns, turns.selectExpr("conv_id", "conv_id as base_id", "1 as head")).count() == 0
