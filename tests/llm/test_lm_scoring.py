import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import lm_scoring as lm


def test_every_id_counts_once():
    texts = [np.arange(n) for n in (0, 1, 7, 8, 31, 32, 33, 200)]
    inputs, targets, use, owner = lm.windows(texts)
    for i, text in enumerate(texts):
        assert targets[owner == i][use[owner == i]].tolist() == [*text.tolist(), lm.END]
        assert inputs[owner == i][use[owner == i]].tolist() == [lm.END, *text.tolist()]


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    w = {k: draw.standard_normal(s) * 0.2 for k, s in lm._SHAPES.items()}
    inputs, classes, use = draw.integers(0, 50, (3, lm.WINDOW)), draw.integers(0, 9, (3, lm.WINDOW)), draw.random((3, lm.WINDOW)) < 0.8

    def loss():
        p = lm._softmax(lm._attend(w, inputs)[-1] @ w["out"] + w["bias"])
        return -np.log(np.take_along_axis(p, classes[..., None], -1)[..., 0])[use].mean()

    for k, g in lm.gradients(w, inputs, classes, use).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[k][at] += 1e-5
        up = loss()
        w[k][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-4 * max(1, abs(g[at]))
        w[k][at] += 1e-5


def test_every_training_text_reaches_the_model(spark):
    """Each text has an id of its own, whose embedding changes only if the model was fitted on that text."""
    texts = np.arange(60, dtype=np.uint16)
    counts = np.zeros(lm._IDS)
    counts[texts] = 20
    tokens = spark.createDataFrame([(int(i), bytearray(np.full(20, i, np.uint16).tobytes())) for i in texts], "row long, ids binary")
    before, after = lm.train(tokens.limit(0), counts), lm.train(tokens, counts)
    rank = lm.ranks_and_shares(counts)[0][texts]
    assert (before["embed"][rank] != after["embed"][rank]).any(axis=1).all()


def test_base_scores_and_held_out_gain(spark, sf01, monkeypatch):
    """Word scores equal a plain count; the attention model beats subword frequencies on held-out documents."""
    monkeypatch.setattr(lm, "_COMMON_WORDS", 50)
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() for r in docs.collect()}
    rows = {r["doc_id"]: r for r in lm.document_scores(spark, sf01).collect()}
    count = Counter(x for i, t in texts.items() if not rows[i]["held_out"] for x in [*t, None])
    below = math.log10(sum(count.values()) + len(count) + 1)
    for i, t in texts.items():
        assert rows[i]["n_tokens"] == len(t) + 1 and rows[i]["train_tokens"] == sum(count.values())
        assert rows[i]["n_known"] == sum(count[x] > 0 for x in [*t, None])
        assert math.isclose(rows[i]["base_score"], sum(math.log10(count[x] + 1) - below for x in [*t, None]), rel_tol=1e-9)
    held = [r["doc_id"] for r in rows.values() if r["held_out"]]
    path = lm.os.path.join(lm.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = {i: [*lm.subword_ids(b" ".join(t).decode(), path).tolist(), lm.END] for i, t in texts.items()}
    seen = Counter(x for i, t in ids.items() if not rows[i]["held_out"] for x in t)
    plain = sum(math.log10((seen[x] + 1) / (sum(seen.values()) + lm._IDS)) for i in held for x in ids[i])
    assert sum(rows[i]["score"] for i in held) > 0.85 * plain


def test_odd_rows(spark):
    rows = [(1, "some words here"), (1, "some words here"), (None, None), (2, ""), (3, "word " * 50_000), (4, " " * 100_000), (5, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "2 as score")
    out = lm.score_texts(docs, F.lit(False)).collect()
    assert sorted(r["n_tokens"] for r in out) == [1, 1, 1, 2, 4, 4, 50_001]
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in out)
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert all(r["n_known"] == 0 for r in lm.score_texts(docs, F.lit(True)).collect())


def test_class_gradients_match_differences():
    """The class is predicted in two steps; the loss is the sum of both."""
    draw = np.random.default_rng(1)
    w = {k: draw.standard_normal(s) * 0.2 for k, s in lm._SHAPES.items()}
    inputs, classes, use = draw.integers(0, 50, (3, lm.WINDOW)), draw.integers(0, lm._CLASSES, (3, lm.WINDOW)), draw.random((3, lm.WINDOW)) < 0.8
    group, place = classes // lm._GROUP, classes % lm._GROUP

    def loss():
        y = lm._attend(w, inputs)[-1]
        first = np.take_along_axis(lm._softmax(y @ w["out"] + w["bias"]), group[..., None], -1)
        inner = np.einsum("bpw,bpwc->bpc", y, w["place_out"][group]) + w["place_bias"][group]
        return -np.log(first * np.take_along_axis(lm._softmax(inner), place[..., None], -1))[..., 0][use].mean()

    found = lm.gradients(w, inputs, group, use, place)
    assert found.keys() == lm._SHAPES.keys()
    for k, g in found.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[k][at] += 1e-5
        up = loss()
        w[k][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - g[at]) < 1e-4 * max(1, abs(g[at]))
        w[k][at] += 1e-5
