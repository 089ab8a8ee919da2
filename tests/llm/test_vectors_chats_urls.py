"""Vector search, chat formatting and URL filtering on rows made up for the tests."""

import math

import numpy as np

from strideflow.llm import chat, exact_search, neighbours, urls

SCHEMA = "vec_id long, embedding array<float>"


def _vectors(spark, count=900):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(count)]
    rows += [(count + k, rows[3][1]) for k in range(12)]
    odd = [(5000, None), (5001, [None] * 8), (5002, [math.nan] * 8), (5003, [0.0] * 8), (5004, [1.0]), (5005, [math.inf] * 8)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA)


def test_exact_search_matches_brute_force(spark):
    rows, df = _vectors(spark)
    ids = np.array([i for i, _ in rows] + [5003])
    ints = np.floor(1024 * np.array([v for _, v in rows] + [[0.0] * 8])).astype(np.int64)
    want = set()
    for q in range(0, 100, 3):
        score = ints @ ints[q]
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != q][:10]
        want |= {(q, n, ids[k], score[k]) for n, k in enumerate(order, 1)}
    got = exact_search.exact_top_k(df, df.where("vec_id < 100 and vec_id % 3 = 0"), 10, 1024)
    assert {tuple(r) for r in got.collect()} == want


def test_exact_search_broadcasts_no_copies_of_the_queries(spark, monkeypatch):
    df = _vectors(spark)[1]
    search = lambda: exact_search.exact_top_k(df, df.where("vec_id % 10 = 0"), 10, 1024)
    want = {tuple(r) for r in search().collect()}
    monkeypatch.setattr(exact_search.V, "BLOCK_ROWS", 50)
    monkeypatch.setattr(exact_search, "AREAS", 4)
    found = search()
    assert {tuple(r) for r in found.collect()} == want
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_many_rows_of_the_query_hide_no_match(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    rows += [(0, [9.0] * 8)] * 15 + [(70, rows[3][1])] * 2
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = lambda v: np.floor(1024 * np.array(v)).astype(np.int64)
    asked = whole(min(v for i, v in rows if i == 0))
    want = sorted((-int(whole(v) @ asked), i) for i, v in rows if i != 0)[:10]
    got = exact_search.exact_top_k(df, df.where("vec_id = 0"), 10, 1024).orderBy("rank").collect()
    assert [(-r["score"], r["vec_id"]) for r in got] == want


def test_neighbours_are_mostly_found(spark):
    rows, df = _vectors(spark)
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    got = neighbours.nearest_neighbours(df, df.where("vec_id < 60"), 10).collect()
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in got}
    want = []
    for q in range(60):
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        want += [(q, ids[k], away[k]) for k in np.lexsort((ids, away)) if ids[k] != q][:10]
    assert np.mean([(q, v) in found for q, v, _ in want]) >= 0.9
    assert all(abs(found[q, v] - d) < 1e-12 for q, v, d in want if (q, v) in found)


def test_searches_of_few_vectors_return_all(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], SCHEMA)
    for found in (exact_search.exact_top_k(df, df, 10, 1024), neighbours.nearest_neighbours(df, df, 10)):
        assert found.count() == 6
    assert exact_search.exact_top_k(df.limit(0), df.limit(0), 10, 1024).count() == 0
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0), 10).count() == 0


def test_far_off_vectors_have_all_their_neighbours(spark):
    """Five vectors far from forty tight clusters have a list of their own."""
    rng = np.random.default_rng(8)
    centres = 10 * rng.normal(size=(40, 8))
    points = np.concatenate([centres[np.arange(1200) % 40], np.full((5, 8), 1000.0)]) + 0.01 * rng.normal(size=(1205, 8))
    rows = list(enumerate(points.tolist()))
    df = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest_neighbours(df, df, 10).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == {i: 10 for i, _ in rows}


def test_only_maximal_conversations_stay(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"),
            (3, 1, "assistant", "hello"), (3, 1, "assistant", "hello"), (4, 0, "user", "ho <|im_end|>"), (5, None, None, None),
            (None, 0, "user", "lost")]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r["conv_id"], r["n_turns"], r["n_logged"], r["text"]) for r in got} == {
        (2, 2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"),
        (4, 1, 1, "<|im_start|>user\nho <| im_end |><|im_end|>\n"),
        (5, 1, 1, "<|im_start|>unknown\n<|im_end|>\n")}


def test_urls_follow_rules_then_the_model(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("bad.org", "/x", "block")]
    rows = [(k, f"http://good{k % 7}.org/page/{k}") for k in range(60)] + [(100 + k, f"http://bad.org/x{k}zqzq") for k in range(60)]
    rows += [(500, None), (501, "nothing"), (502, "HTTP://Sub.BAD.org/x?y#z"), (503, "http://good1.net/page/3"), (504, "http://bad.net/x3zqzq")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert got[500] == ("", "", None, "block") and got[501][:3] == ("", "", None)
    assert got[502] == ("sub.bad.org", "/x", "bad.org/x", "block")
    assert got[0] == ("good0.org", "/page/0", "org/", "allow")
    assert (got[503][3], got[504][3]) == ("allow", "block")
