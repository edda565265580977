"""Log-probabilities of documents under a small causal self-attention model and a word-count model.

Texts become subword ids of a public byte-level tokenizer. The attention model reads windows of
``WINDOW`` ids that overlap by ``OVERLAP``; each id is scored once, in the window where it has the
longer context. The model predicts the id's class, given by its frequency in the training texts:
frequent ids have a class of their own, the others share classes. A class is predicted in two
steps: its group of ``_GROUP`` classes, then its place in the group. An id's share of its class comes from
its count in all training texts.

The model is trained in numpy where the data lies: in each round every task fits a copy on its own
part of the training texts, and the copies are averaged. Every training text is read in exactly
one round, so the number of updates grows with the corpus.

The word-count model gives a word (c + 1) / (N + V + 1), where c is its count, N the number of all
tokens and V of distinct ones in the training texts; every text ends in one extra token.

Defined results: a null text is empty, and an empty text is scored for its end. Repeated rows and
null ids are scored like any other row.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import id_remainder
from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

WINDOW, OVERLAP = 32, 8
END = 50256
_IDS = END + 1
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TEXT_BLOCK = 1 << 15  # characters given to the tokenizer at once
_INPUTS = 4096  # frequency ranks with an embedding of their own
_CLASSES, _SINGLE = 256, 224
_GROUP = 16
_WIDTH = 32
_BATCH = 64
_SCORED_AT_ONCE = 64  # windows whose values stay in a core's cache
_COMMON_WORDS = 200_000
_SHAPES = {"embed": (_INPUTS, _WIDTH), "place": (WINDOW, _WIDTH), "query": (_WIDTH, _WIDTH), "key": (_WIDTH, _WIDTH), "value": (_WIDTH, _WIDTH), "out": (_WIDTH, _CLASSES // _GROUP), "bias": (_CLASSES // _GROUP,), "place_out": (_CLASSES // _GROUP, _WIDTH, _GROUP), "place_bias": (_CLASSES // _GROUP, _GROUP)}
_CAUSAL = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

Weights = dict[str, np.ndarray]


@functools.cache
def _encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def subword_ids(text: str, path: str) -> np.ndarray:
    encode = _encoder(path).encode_to_numpy
    return np.concatenate([encode(text[at : at + _TEXT_BLOCK]) for at in range(0, len(text) or 1, _TEXT_BLOCK)]).astype(np.uint16)


def windows(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of all windows, which targets count, and each window's text. Every id and every end counts once."""
    flat = np.concatenate([x for text in ids for x in ([END], text)] + [[END]]).astype(np.int64)
    n = np.array([len(text) + 1 for text in ids])
    step = WINDOW - OVERLAP
    each = np.maximum(1, -(-(n - OVERLAP) // step))
    owner = np.repeat(np.arange(len(n)), each)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    inside = nth[:, None] * step + np.arange(WINDOW)
    counts = (inside < n[owner][:, None]) & ((np.arange(WINDOW) >= OVERLAP) | (nth == 0)[:, None])
    at = (np.cumsum(n) - n)[owner][:, None] + np.minimum(inside, n[owner][:, None] - 1)
    return flat[at], flat[at + 1], counts, owner


def _softmax(x: np.ndarray, axis: int = -1) -> np.ndarray:
    """numpy is several times faster along any axis but the last when it is this short."""
    x = x - x.max(axis=axis, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=axis, keepdims=True)
    return x


def _attend(w: Weights, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["embed"][inputs] + w["place"]
    # One large product is faster than one for each window and each of the three.
    joined = x.reshape(-1, _WIDTH) @ np.concatenate([w["query"] / np.float32(_WIDTH**0.5), w["key"], w["value"]], axis=1)
    q, k, v = np.split(joined.reshape(*x.shape[:-1], -1), 3, axis=-1)
    a = k @ q.transpose(0, 2, 1)
    a += _CAUSAL.T
    a = _softmax(a, 1).transpose(0, 2, 1)
    return x, q, k, v, a, x + a @ v


def _by_group(counts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Positions that count, ordered by group, and where each group stands among them."""
    at = np.flatnonzero(counts)
    of = groups.reshape(-1)[at].astype(np.uint8)
    ends = np.cumsum(np.bincount(of, minlength=_CLASSES // _GROUP))
    return at[np.argsort(of, kind="stable")], [slice(a, b) for a, b in zip([0, *ends[:-1]], ends)]


def gradients(w: Weights, inputs: np.ndarray, groups: np.ndarray, counts: np.ndarray, places: np.ndarray | None = None) -> Weights:
    """Gradients of the mean cross-entropy over the targets that count: of their groups and, if given, their places in them."""
    x, q, k, v, a, y = _attend(w, inputs)
    flat = lambda m: m.reshape(-1, m.shape[-1])
    at, parts = _by_group(counts, groups)
    asked, each = flat(y)[at], np.asarray(1 / max(1, len(at)), y.dtype)

    def miss(y: np.ndarray, out: np.ndarray, bias: np.ndarray, targets: np.ndarray) -> np.ndarray:
        p = _softmax(out.T @ y.T + bias[:, None], 0)
        p[targets, np.arange(len(y))] -= 1
        p *= each
        return p

    d = miss(asked, w["out"], w["bias"], groups.reshape(-1)[at])
    back, found = d.T @ w["out"].T, {"out": (d @ asked).T, "bias": d.sum(1)}
    if places is not None:
        found |= {name: np.zeros_like(w[name]) for name in ("place_out", "place_bias")}
        wanted = places.reshape(-1)[at]
        for g, part in enumerate(parts):
            if part.start < part.stop:
                d = miss(asked[part], w["place_out"][g], w["place_bias"][g], wanted[part])
                back[part] += d.T @ w["place_out"][g].T
                found["place_out"][g], found["place_bias"][g] = (d @ asked[part]).T, d.sum(1)
    dy = np.zeros_like(x)
    flat(dy)[at] = back
    da = (v @ dy.transpose(0, 2, 1)).transpose(0, 2, 1)
    da -= (da * a).sum(-1, keepdims=True)
    da *= a
    scale = np.asarray(_WIDTH**-0.5, y.dtype)
    # q holds the scale already; the gradient of the query weights still needs it.
    joined = np.concatenate([da @ (k * scale), da.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dy], axis=-1)
    names = ("query", "key", "value")
    dx = dy + (flat(joined) @ np.concatenate([w[name] for name in names], axis=1).T).reshape(x.shape)
    order = np.argsort(inputs.reshape(-1).astype(np.uint16), kind="stable")
    rows = inputs.reshape(-1)[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    embed = np.zeros_like(w["embed"])
    embed[rows[starts]] = np.add.reduceat(flat(dx)[order], starts)
    return found | {"embed": embed, "place": dx.sum(0)} | dict(zip(names, np.split(flat(x).T @ flat(joined), 3, axis=1)))


def ranks_and_shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every id: its frequency rank, its class, and its log-probability within the class."""
    rank = np.empty(_IDS, np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(_IDS)
    edges = np.geomspace(_SINGLE, _IDS, _CLASSES - _SINGLE + 1)[1:-1]
    of_class = np.where(rank < _SINGLE, rank, _SINGLE + np.searchsorted(edges, rank, side="right"))
    total = np.bincount(of_class, counts + 1.0, _CLASSES)
    return rank, of_class, np.log((counts + 1.0) / total[of_class])


def _flatten(w: Weights) -> np.ndarray:
    return np.concatenate([w[k].reshape(-1) for k in _SHAPES]).astype(np.float32)


def _unflatten(values: np.ndarray) -> Weights:
    ends = np.cumsum([np.prod(s) for s in _SHAPES.values()])
    return {k: part.reshape(s) for (k, s), part in zip(_SHAPES.items(), np.split(values.astype(np.float32), ends[:-1]))}


def _texts(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in column.to_pylist()]


def train(tokens: DataFrame, counts: np.ndarray, rounds: int = 3, rate: float = 0.05) -> Weights:
    """Fit the attention model on all rows of ``tokens`` (row, ids), a different part of them in each round."""
    rank, of_class, _ = ranks_and_shares(counts)
    start = np.random.default_rng(11)
    w = {k: (start.standard_normal(s) * 0.1).astype(np.float32) for k, s in _SHAPES.items()}
    sizes = np.bincount(of_class, counts + 1.0, _CLASSES).reshape(w["place_bias"].shape)
    w["bias"], w["place_bias"] = (np.log(n / n.max(axis=-1, keepdims=True)).astype(np.float32) for n in (sizes.sum(axis=1), sizes))

    def fit(values: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w, seen, order = _unflatten(values.copy()), 0, np.random.default_rng(3)
            squares = {k: np.full(s, 1e-8, np.float32) for k, s in _SHAPES.items()}
            for batch in batches:
                if not batch.num_rows:
                    continue
                inputs, targets, use, _ = windows(_texts(batch.column(0)))
                inputs, classes = np.minimum(rank[inputs], _INPUTS - 1), of_class[targets]
                mixed = order.permutation(len(inputs))
                for at in range(0, len(mixed), _BATCH):
                    part = mixed[at : at + _BATCH]
                    for k, g in gradients(w, inputs[part], classes[part] // _GROUP, use[part], classes[part] % _GROUP).items():
                        # Only ids in this part have a gradient.
                        rows = np.flatnonzero(np.bincount(inputs[part].reshape(-1))) if k == "embed" else slice(None)
                        g = g[rows]
                        squares[k][rows] += g * g
                        w[k][rows] -= np.float32(rate) * g / np.sqrt(squares[k][rows])
                seen += int(use.sum())
            if seen:
                flat = _flatten(w).astype(float)
                yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat)), "total": flat * seen, "seen": np.full(len(flat), float(seen))})

        return run

    for part in range(rounds):
        chosen = F.pmod(F.xxhash64("row"), F.lit(rounds)) == part
        fitted = tokens.where(chosen).select("ids").mapInArrow(fit(_flatten(w)), "i long, total double, seen double")
        mean = fitted.groupBy("i").agg((F.sum("total") / F.sum("seen")).alias("w")).toPandas()
        if len(mean):
            w = _unflatten(mean.sort_values("i")["w"].to_numpy())
    return w


def _log_share(y: np.ndarray, out: np.ndarray, bias: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log-probability that an output layer gives each row's target."""
    logits = out.T @ y.T + bias[:, None]
    logits -= logits.max(axis=0)
    own = logits[targets, np.arange(len(targets))]
    return own - np.log(np.exp(logits, out=logits).sum(axis=0))


def text_scores(ids: list[np.ndarray], w: Weights, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of each text, its end included."""
    rank, of_class, within = known
    scores = np.zeros(len(ids))
    inputs, targets, use, owner = windows(ids)
    for at in range(0, len(inputs), _SCORED_AT_ONCE):
        part = slice(at, at + _SCORED_AT_ONCE)
        target, of_text = targets[part].reshape(-1), np.repeat(owner[part], WINDOW)
        group, place = np.divmod(of_class[target], _GROUP)
        chosen, parts = _by_group(use[part], group)
        y = _attend(w, np.minimum(rank[inputs[part]], _INPUTS - 1))[-1].reshape(-1, _WIDTH)[chosen]
        found = _log_share(y, w["out"], w["bias"], group[chosen]) + within[target[chosen]]
        for g, rows in enumerate(parts):
            if rows.start < rows.stop:
                found[rows] += _log_share(y[rows], w["place_out"][g], w["place_bias"][g], place[chosen[rows]])
        scores += np.bincount(of_text[chosen], found, len(ids))
    return scores / np.log(10)


def _lower(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    seen: Counter = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(_lower(text).split())
            if len(seen) > 200_000:
                yield rows(seen)
                seen = Counter()
    yield rows(seen)


def _read_texts(common: dict[bytes, int], path: str):
    """Subword ids, and the word-count model's sums over common words; other words are passed on with their number."""
    logs = {word: float(np.log10(n + 1)) for word, n in common.items()}
    rare = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, out = whole.slice(at, 500), []
                for text in batch.column(3).to_pylist():
                    low = _lower(text)
                    words = low.split()
                    each = [logs.get(x) for x in words]
                    found = [x for x in each if x is not None]
                    others = Counter(x for x, known in zip(words, each) if known is None) if len(found) < len(words) else {}
                    out.append((subword_ids(low.decode("utf-8", "replace"), path).tobytes(), len(words) + 1, len(found), sum(found), [{"word": x, "times": n} for x, n in others.items()]))
                ids, n, known, logsum, others = zip(*out)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary()), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(logsum, pa.float64()), pa.array(others, rare)], _READ.names)

    return run


_READ = pa.schema([(c, pa.null()) for c in ("row", "doc_id", "held_out", "ids", "n_tokens", "known", "logs", "rare")])


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(_IDS, np.int64)
    for batch in batches:
        seen += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16), minlength=_IDS)
        seen[END] += batch.num_rows
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"id": used, "n": seen[used]})


def score_texts(docs: DataFrame, held_out: Column, tokenizer: str | None = None) -> DataFrame:
    """Scores of every row by both models, which learn from the rows that are not ``held_out``.

    ``tokenizer`` is the path of a rank file of ``END`` byte-pair ids; by default the one in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lm")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    words = save_table(texts.where("not held_out").select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), folder + "/words")
    size = words.agg(F.count("*").alias("v"), F.sum("n").alias("n")).first()
    ends = texts.where("not held_out").count()
    total, distinct = (size["n"] or 0) + ends, size["v"] + (ends > 0)
    common = {bytes(r["word"]): r["n"] for r in words.where(F.length("word") <= 64).orderBy(F.desc("n"), "word").limit(_COMMON_WORDS).collect()}
    read = texts.mapInArrow(_read_texts(common, path), "row long, doc_id long, held_out boolean, ids binary, n_tokens long, known long, logs double, rare array<struct<word:binary,times:long>>")
    read = save_table(read, folder + "/read")
    counts = np.zeros(_IDS)
    for r in read.where("not held_out").select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    model, known = train(read.where("not held_out").select("row", "ids"), counts), ranks_and_shares(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(text_scores(_texts(batch.column(batch.num_columns - 1)), model, known))], ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "score"])

    scored = read.select("row", "doc_id", "held_out", "n_tokens", "known", "logs", "ids").mapInArrow(run, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, score double")
    rare = read.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(words, "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from about six sevenths of them."""
    return score_texts(table(spark, folder, "documents"), id_remainder("doc_id", 7) == 2)
