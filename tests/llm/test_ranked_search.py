import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import ranked_search as rs

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t)]
    documents, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, text in dict.fromkeys(items):
        if i is not None:
            asked.setdefault(i, []).extend(plain_terms(text))
    out = []
    for item, terms in asked.items():
        scored = []
        for i, c in counts:
            m = 100 - 25 + (25 * sum(c.values()) * documents) // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_terms():
    for text in ("It's A-b_c 9×9 Ünï x y É", "", " \t\n", "a\x7fb\x00c[d]{e}~f`g^h@i:j/k"):
        assert [t.decode() for t in rs.terms_of(text.encode())] == plain_terms(text)


def test_shared_sets_keep_every_item():
    """The graph adds up to the same terms as the item, with fewer additions."""
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words[:40], k=30) + draw.choices(words, k=draw.choice([5, 600]))).encode() for _ in range(40)]
    graph = rs.plan(list(range(40)), texts)
    values = np.zeros((len(graph["terms"]) + len(graph["pairs"]), len(graph["terms"])), int)
    values[: len(graph["terms"])] = np.eye(len(graph["terms"]), dtype=int)
    for i, (a, b) in enumerate(graph["pairs"], len(graph["terms"])):
        values[i] = values[a] + values[b]
    for item, text in zip(graph["items"], texts):
        assert dict(zip(graph["terms"], values[item["parts"]].sum(axis=0))) == {t: Counter(text.split())[t] for t in graph["terms"]}
    assert len(graph["pairs"]) + sum(len(i["parts"]) for i in graph["items"]) < sum(len(t.split()) for t in texts)


def test_ranks_match_brute_force(spark):
    draw = random.Random(3)
    words = [f"W{i}" for i in range(60)] + ["é", "the", "The"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(400)]
    docs += [(500 + i, "the the w1 w2") for i in range(30)] + [(600, None), (601, ""), (602, "?!"), (603, "w1 " * 100_000), (None, "w1 w2"), (0, docs[0][1])]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 20)))) for i in range(30)]
    items += [(40, None), (41, "nowhere"), (42, "w1 w2 the"), (42, "w1 w2 the"), (42, "w5"), (None, "w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n": F.lit(1), "terms": F.lit("x")})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(7))
    for block_bytes in (1 << 20, 500):
        assert sorted(map(tuple, rs.search(table, asked, 7, block_bytes).collect())) == plain_ranks(docs, items, 7)
    assert rs.search(table.limit(0), asked).count() == 0 and rs.search(table, asked.limit(0)).count() == 0


def test_stored_documents(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, rs.ranked_documents(spark, sf001).collect())) == plain_ranks(docs, items, 20)
