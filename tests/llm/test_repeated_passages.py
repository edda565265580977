import hashlib
import random

import pytest

from cadenza.llm import repeated_passages as rp
from cadenza.llm.suffix_groups import suffix_array


def brute_force(rows):
    """Bytes kept of each (id, text), by a table of all strings."""
    seen, kept = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - rp.LENGTH + 1):
            s = data[i : i + rp.LENGTH]
            if s in seen:
                gone[i : i + rp.LENGTH] = b"\1" * rp.LENGTH
            seen.add(s)
        kept[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_suffix_array_of_small_strings():
    draw = random.Random(4)
    for _ in range(500):
        s = [draw.randrange(3) for _ in range(draw.randrange(1, 40))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])
    assert suffix_array([]) == []


@pytest.mark.parametrize("crowded", [5000, 2])
def test_matches_brute_force(spark, crowded):
    draw = random.Random(8)
    words = ["alpha", "be", "gamma", "é", "delta", "x", "omega", "river", "house"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passages = [text(draw.choice([15, 22, 30, 60])) for _ in range(12)]
    rows = [(i, "".join(draw.choice([text(draw.randrange(30)), p[draw.randrange(20) :], p]) for p in draw.choices(passages, k=3))) for i in range(150)]
    rows += [(200, rows[3][1]), (201, "z" * 1000), (202, "ab" * 300), (203, None), (204, ""), (205, "z" * 99), (206, "z" * 100), (207, passages[3] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as tag").repartition(5)
    got = {r["doc_id"]: bytes(r["kept"]) for r in rp.without_repeats(docs, crowded).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and then " * 2 + "it sleeps"
    rows = [(5, text), (5, text), (None, text), (6, "short"), (None, None)]
    out = rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in out) == [(0, 0), (0, 0), (5, len(text)), (5, len(text)), (6, 5)]
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_against_brute_force(spark, sf001):
    """Sizes and digest of every document's remaining bytes."""
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    kept, sizes = brute_force(rows), {doc: len((text or "").encode()) for doc, text in rows}
    out = rp.repeated_passages(spark, sf001).collect()
    assert len(out) == len(rows) and sum(r["n_removed"] for r in out) > 0
    for r in out:
        own = kept[r["doc_id"]]
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (sizes[r["doc_id"]], sizes[r["doc_id"]] - len(own), hashlib.sha256(own).hexdigest())
        assert (r["n_spans"] > 0) == (r["n_removed"] > 0)
