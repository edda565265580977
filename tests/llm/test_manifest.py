import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadenza.llm import manifest as mf


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and each leaf's siblings as (left, right) level by level."""
    paths, spots, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for path, spot in zip(paths, spots):
            run, at = runs[spot // 16], spot % 16
            path += ["".join(run[:at]), "".join(run[at + 1 :])]
        spots, level = [s // 16 for s in spots], [h(*run) for run in runs]
    return level[0], paths


def plain_manifest(rows):
    """Rows of (id, source, leaf, seen)."""
    sources = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        sources.setdefault(r[1], []).append(r)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sources[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    out = []
    for s, upper in zip(names, above):
        for r, path in zip(sources[s], trees[s][1]):
            d = r[3]
            for left, right in zip((path + upper)[::2], (path + upper)[1::2]):
                d = h(left, d, right)
            out.append((r[0], r[2], trees[s][0], root, h(*path, *upper), d, d == root))
    return sorted(out, key=str)


@pytest.fixture
def many_tasks(spark):
    """Keeps small shuffles in several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("levels", [3, 1])
def test_matches_plain_trees(spark, many_tasks, levels):
    """Trees of one to many levels, in one round or several; ids that repeat or are null."""
    rows = []
    for s, n in {None: 3, "": 1, "a": 16, "b": 17, "é": 256, "z": 600, "B": 257, **{f"s{i}": 1 for i in range(20)}}.items():
        rows += [(i * 7 % 1009, s, h(str(s), str(i)), h("changed") if i % 5 == 0 else h(str(s), str(i))) for i in range(n)]
    rows += [(5, "a", h("x"), h("x")), (5, "a", h("x"), h("x")), (None, "a", h("y"), h("y"))]
    table = spark.createDataFrame(rows, "id long, source string, leaf string, seen string").withColumns({"tree": F.lit(1), "digest": F.lit(2)})
    assert sorted(map(tuple, mf.merkle_manifest(table, levels=levels).collect()), key=str) == plain_manifest(rows)


def test_kept_proofs_lead_to_the_root(spark):
    rows = [(i, "ab"[i % 2], h(str(i)), h(str(i))) for i in range(40)]
    for r in mf.merkle_manifest(spark.createDataFrame(rows, "id long, source string, leaf string, seen string"), keep_proofs=True).collect():
        assert r["verified"] and mf.fold(r["leaf"], r["proof"]) == r["root"]


def test_empty_table(spark):
    assert mf.merkle_manifest(spark.createDataFrame([], "id long, source string, leaf string, seen string")).count() == 0


def test_stored_documents(spark, sf001):
    rows = []
    for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect():
        leaf = lambda values: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
        lowered = r["text"] and "".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"])
        seen = leaf([*r[:4], lowered]) if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 else leaf(r)
        rows.append((r["doc_id"], r["source"], leaf(r), seen))
    out = mf.document_manifest(spark, sf001)
    assert out.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, out.collect()), key=str) == plain_manifest(rows)
