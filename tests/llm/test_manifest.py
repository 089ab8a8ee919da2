"""The Merkle manifest against a tree built level by level, on rows made up for the tests."""

from hashlib import sha256

import pytest

from strideflow.llm import manifest

ROWS = "doc_id long, source string, leaf string, claimed string, place string"


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    nodes, covers, siblings = list(leaves), [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        upper, upper_covers = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for leaf in covers[at + k]:
                    siblings[leaf].append((run[:k], run[k + 1:]))
            upper.append(_digest("".join(run)))
            upper_covers.append(sum(covers[at:at + 16], []))
        nodes, covers = upper, upper_covers
    return nodes[0], siblings


def brute_force(rows):
    sources = sorted({s for _, s, *_ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])) for s in sources]
    trees = [_tree([r[2] for r in part]) for part in parts]
    root, over = _tree([subroot for subroot, _ in trees])
    out = []
    for part, (subroot, siblings), upper in zip(parts, trees, over):
        for row, own in zip(part, siblings):
            folded = row[3]
            for before, after in own + upper:
                folded = _digest("".join([*before, folded, *after]))
            proof = _digest("".join("".join(b + a) for b, a in own + upper))
            out.append((row[0], row[2], subroot, root, proof, folded, folded == root))
    return out


def _rows(sizes):
    rows = []
    for source, size in sizes.items():
        for k in range(size):
            leaf = _digest(f"{source} {k}")
            rows.append((k - 3 if k else None, source, leaf, leaf if k % 3 else _digest("altered"), "clash"))
    return rows + rows[:2]


@pytest.mark.parametrize("levels,sizes", [
    (3, {None: 1, "": 2, "a": 16, "é": 17, "b": 300}),
    (1, {None: 3, "a": 257, "c": 272, "b": 16, **{f"s{k}": 1 for k in range(20)}}),
    (2, {"one": 700}), (3, {k: 1 for k in "xyz"})])
def test_manifest_matches_the_plain_tree(spark, levels, sizes):
    rows = _rows(sizes) if len(sizes) != 3 else _rows(sizes)[:3]
    got = [tuple(r) for r in manifest.merkle_manifest(spark.createDataFrame(rows, ROWS).repartition(3), levels).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_row_digest_tells_fields_apart(spark):
    row = spark.createDataFrame([(12, None, "é:", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest("a", "b", "c", "d")).first()[0] == _digest("2:12-3:é:0:")


def test_no_rows_give_no_manifest(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], ROWS)).count() == 0
