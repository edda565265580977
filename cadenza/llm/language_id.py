"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors of hashed character 1-, 2- and 3-grams. A multinomial
logistic regression is trained on them with follow-the-regularised-leader (FTRL-proximal)
updates under an elastic-net penalty, and a temperature fitted on rows left out of the
training makes its probabilities honest. Inverse document frequencies come from every
training row; the weights are fitted on at most ``rows_per_language`` rows of each language
(about that many: rows are drawn by a hash of their id).

Defined results: a text that is null or has no letter is ``und`` with score 0, and so is
every text when no labelled row exists. Repeated rows are predicted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import id_remainder
from cadenza.sources.tables import table

UNDETERMINED = "und"
DIMS_LOG2 = 14
_CHUNK = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # languages x buckets
    idf: np.ndarray
    temperature: float


def has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def gram_counts(text: str) -> np.ndarray:
    """Occurrences of the text's character 1-, 2- and 3-grams by hash bucket."""
    shift = np.uint32(32 - DIMS_LOG2)
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(1 << DIMS_LOG2, np.int64)
    for start in range(0, len(points), _CHUNK):
        c = points[max(0, start - 2) : start + _CHUNK]
        new = min(start, 2)  # characters repeated from the chunk before, for the grams that cross its end
        gram = c * np.uint32(0x9E3779B1)
        for n in (1, 2, 3):
            if n > 1:
                gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + c[n - 1 :] * np.uint32(0x9E3779B1)
            counts += np.bincount(gram[max(0, new - n + 1) :] >> shift, minlength=len(counts))
    return counts


def _unit(index: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    value = (1 + np.log(count)) * idf[index]
    return value / max(float(np.sqrt(value @ value)), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """FTRL-proximal over sparse rows (bucket ids, values, class); returns classes x buckets weights."""
    z = np.zeros((classes, 1 << DIMS_LOG2))
    n = np.zeros_like(z)

    def solved(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            index, value, label = rows[i]
            zi, ni = z[:, index], n[:, index]
            w = solved(zi, ni)
            error = _softmax(w @ value)
            error[label] -= 1
            g = error[:, None] * value
            z[:, index] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[:, index] = ni + g * g
    return solved(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least negative log-likelihood, on a fine geometric grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, rows = np.zeros(1 << DIMS_LOG2, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen += gram_counts(text.as_py()) > 0
            rows += 1
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, len(seen)), "n": np.concatenate([[rows], seen])})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [gram_counts(t.as_py()) for t in batch.column(1)]
        index = [np.flatnonzero(c) for c in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(index, pa.list_(pa.int64())), pa.array([c[i] for c, i in zip(found, index)], pa.list_(pa.int64()))], ["lang", "index", "count"]
        )


def train(labelled: DataFrame, rows_per_language: int = 600, seed: int = 17) -> LanguageModel:
    """Fit a model on columns ``doc_id``, ``text`` and ``lang``; rows with a null text or label are left out."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1 << DIMS_LOG2)), np.ones(1 << DIMS_LOG2), 1.0)
    languages = sorted(sizes)
    totals = labelled.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros((1 << DIMS_LOG2) + 1)
    for r in totals:
        frequency[r["bucket"] + 1] = r["n"]
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows = [
        (np.array(r["index"], np.int64), _unit(np.array(r["index"], np.int64), np.array(r["count"], float), idf), languages.index(r["lang"]))
        for r in drawn.select("lang", "text").mapInArrow(_features, "lang string, index array<long>, count array<long>").collect()
        if r["index"]
    ]
    rows.sort(key=lambda r: (r[2], len(r[0]), r[0].sum()))
    left_out, used = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    weights = fit_ftrl(used or rows, len(languages))
    logits = np.array([weights[:, i] @ v for i, v, _ in left_out]).reshape(-1, len(languages))
    return LanguageModel(languages, weights.astype(np.float32), idf, fit_temperature(logits, np.array([y for *_, y in left_out], int)))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``lang_pred`` and its probability ``score``, which replace columns of those names."""
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(0):
                text = text.as_py()
                if not model.languages or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                count = gram_counts(text)
                index = np.flatnonzero(count)
                p = _softmax(model.weights[:, index] @ _unit(index, count[index], model.idf) / model.temperature)
                names.append(model.languages[int(p.argmax())])
                scores.append(min(1.0, float(p.max())))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*keep, "lang_pred", "score"])

    rows = docs.select(F.col("text").alias("__text"), *keep)
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(score, schema)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds of the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = train(docs.where(~held_out))
    return predict(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
