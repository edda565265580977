import random

from cadenza.llm import decontamination as dc


def test_matches_exact_containment_of_all_pairs(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([3, 8, 20, 45])))) for i in range(30)]
    docs = []
    for d in range(120):
        inside = items[d % 30][1].split()
        for _ in range(draw.randint(0, 3)):
            inside[draw.randrange(len(inside))] = "changed"
        docs.append((d, " ".join(draw.choices(words, k=draw.choice([0, 30, 400])) + inside + draw.choices(words, k=draw.choice([0, 9])))))
    shingles = lambda t, n: {tuple(t.split()[i : i + n]) for i in range(len(t.split()) - n + 1)}
    size = {i: min(5, len(u.split())) for i, u in items}
    want = {(d, i) for d, t in docs for i, u in items if len(shingles(u, size[i]) & shingles(t, size[i])) >= 0.8 * len(shingles(u, size[i]))}
    assert any(size[i] == 3 for _, i in want)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    out = dc.leaked_items(table, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in out.collect()} == want and len(want) > 20
    kept = dc.without_leaks(table, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_blocks_of_items_and_odd_rows(spark, monkeypatch):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "short one"), (None, passage), (5, "x y z a b c")], "item_id long, text string")
    rows = [(1, f"AND: {passage.upper()}!"), (2, None), (3, ""), (4, "short ONE."), (5, "a short one here"), (None, passage), (1, passage), (7, "blah " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as item_id")
    for chars in (1, 10**6):
        monkeypatch.setattr(dc, "_BLOCK_CHARS", chars)
        assert sorted((r["doc_id"] or 0, r["item_id"]) for r in dc.leaked_items(docs, items).collect()) == [(0, 1), (1, 1), (1, 1), (4, 4), (5, 4)]
        assert dc.without_leaks(docs, items).count() == 3
    assert dc.without_leaks(docs, items.limit(0)).count() == 8
