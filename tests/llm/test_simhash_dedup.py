import itertools
import random

import xxhash

from cadenza.llm import simhash_dedup as sd
from cadenza.llm.components import connected_components


def plain_fingerprint(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_plain_version():
    for text in ("A b c", "", None, "one two three four", "One two\x0bthree  four five É É six", "x " * 500):
        assert sd.fingerprint(text, 4) % 2**64 == plain_fingerprint(text, 4)


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    prints = []
    for _ in range(60):
        centre = draw.getrandbits(64)
        prints += [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for _ in range(12)]
    prints = list(dict.fromkeys(prints))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    nodes = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fp long, node long")
    want = components(range(len(prints)), [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    for cell_rows in (20_000, 5):
        links = sd.near_links(nodes, 4, cell_rows).collect()
        assert all((prints[r["a"]] ^ prints[r["b"]]).bit_count() >= 1 for r in links)
        assert components(range(len(prints)), [(r["a"], r["b"]) for r in links]) == want


def test_long_chain_is_one_component(spark, tmp_path):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (200, 200)]
    out = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path))
    found = {r["node"]: r["component"] for r in out.collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100}


def test_odd_rows(spark):
    rows = [(3, "same text here now ok"), (1, "SAME text here now ok"), (3, "same text here now ok"), (8, None), (9, ""), (None, "same text here now ok"), (11, "w " * 100_000)]
    out = sd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fp", "2 as node")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in out) == [(0, None), (1, 1), (3, 1), (3, 1), (8, 8), (9, 8), (11, 11)]
    assert sd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
