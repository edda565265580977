"""Secrets in texts: known shapes, and strings that pass for random keys.

Known shapes are credential assignments, access keys and long hex strings. Beyond them, every
long run of key characters that mixes letters and digits is tested for randomness. The
narrowest encoding that can write the run (digits with a-f, letters in one case with digits,
letters in both cases with digits, base64) gives each character a value, and three tests ask
whether the values look uniform and independent: a chi-squared test of how often each part of
the alphabet occurs, a runs test above and below the alphabet's middle, and a serial
correlation test. Their p-values are combined by Bonferroni's rule.

A small p-value shows that a run has structure. Which runs count as structured is decided over
all runs of the corpus by the Benjamini-Hochberg rule, so that of the runs set aside only a share
``fdr`` is expected to be random keys. The p-values of short runs are raised first, because the tests
can tell less of them. No p-value is lowered, so a run is set aside only if its own p-value is at
most ``fdr``, however long it is.

Short identifiers seldom fail these tests, so a run must also look unlike words. In identifiers most
neighbouring letters are common pairs and digits stand together; at most three in ten neighbours
break this. A second p-value, a bound that falls with the run's length, says how well a run agrees
with that. By the same rule over all runs, of those reported as ``random`` only a share ``fdr`` is
expected to be identifiers.

Defined results: a null or empty text has no spans. Runs under 20 characters are not tested: so
few characters can't tell keys from names. Whole texts are read, positions are code points, ends
are exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ENCODINGS = tuple(
    (re.compile(f"[{pattern}]+"), {c: i for i, c in enumerate(alphabet)})
    for pattern, alphabet in (
        ("0-9a-f", "0123456789abcdef"),
        ("0-9A-F", "0123456789ABCDEF"),
        ("0-9a-z", "0123456789abcdefghijklmnopqrstuvwxyz"),
        ("0-9A-Z", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        ("0-9A-Za-z", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
        ("0-9A-Za-z+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
        ("0-9A-Za-z_-", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    )
)
# The most common pairs of letters within English words.
_COMMON_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
    "ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie "
    "wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab "
    "gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl du "
    "ga qu ue ff ba ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu br bi pt ak pu ui rg ib tl ny ki rk ys".split()
)
_UNLIKE_WORDS = 0.3  # share of an identifier's neighbours that may be no common pair
_TYPICAL_LENGTH = 32
_STEPS = 200  # p-values are counted by hundredths of a power of ten down to 1e-20

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """Credential assignments, access keys and long hex strings, leftmost and not overlapping within a kind."""
    found: list[Span] = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness_p(run: str) -> float | None:
    """Combined p-value of the hypothesis that ``run`` is uniform over its encoding; None if no encoding fits or a character class is missing."""
    run = run.rstrip("=")
    values = next((codes for pattern, codes in _ENCODINGS if pattern.fullmatch(run)), None)
    if values is None or not any(c.isdigit() for c in run) or not any(c.isalpha() for c in run):
        return None
    x, n, size = [values[c] for c in run], len(run), len(values)
    bins = max(2, min(8, n // 5))
    counts, expected = [0] * bins, [0] * bins
    for v in x:
        counts[v * bins // size] += 1
    for v in range(size):
        expected[v * bins // size] += 1
    chi = sum((c - n * e / size) ** 2 / (n * e / size) for c, e in zip(counts, expected))
    df = bins - 1
    # Wilson and Hilferty's cube root makes chi-squared nearly normal; only large values count against uniformity.
    z = ((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 / (9 * df))
    uniform = 0.5 * math.erfc(z / math.sqrt(2))
    high = [2 * v >= size for v in x]
    a = sum(high)
    b = n - a
    if a and b:
        runs = 1 + sum(p != q for p, q in zip(high, high[1:]))
        mean = 1 + 2 * a * b / n
        spread = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        alternating = _normal_tail((runs - mean) / math.sqrt(spread))
    else:
        alternating = 2.0 ** (1 - n)
    m = sum(x) / n
    var = sum((v - m) ** 2 for v in x)
    serial = _normal_tail((sum((p - m) * (q - m) for p, q in zip(x, x[1:])) / var + 1 / n) * math.sqrt(n)) if var else 0.0
    return min(1.0, 3 * min(uniform, alternating, serial))


def word_p(run: str) -> float:
    """Bound on the chance that a name made of words has as few common letter pairs, and as many changes between letters and digits."""
    told = unlike = 0
    for a, b in zip(run, run[1:]):
        if not (a.isalnum() and b.isalnum()) or a.isdigit() and b.isdigit() or a.islower() and b.isupper():
            continue
        told += 1
        unlike += a.isdigit() or b.isdigit() or (a + b).lower() not in _COMMON_PAIRS
    share = unlike / told if told else 0.0
    if share <= _UNLIKE_WORDS:
        return 1.0
    # Chernoff's bound of the binomial tail.
    apart = share * math.log(share / _UNLIKE_WORDS) + ((1 - share) * math.log((1 - share) / (1 - _UNLIKE_WORDS)) if share < 1 else 0.0)
    return math.exp(-told * apart)


def _size(p: float) -> int:
    """Hundredths of a power of ten below 1, rounded towards 1."""
    return min(_STEPS * 10, int(-100 * math.log10(max(p, 1e-300))))


def _step(run: str, p: float) -> int:
    """Size of the p-value, raised for short runs."""
    return _size(min(1.0, p * max(1.0, _TYPICAL_LENGTH / len(run))))


def random_runs(text: str, known: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """Each run of key characters outside the known spans that has a randomness test: start, end, and the sizes of its two p-values."""
    known, at, reach = sorted(known), 0, 0
    for m in _RUN.finditer(text):
        # The furthest end among the known spans that begin before the run ends.
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start() and (p := randomness_p(m[0])) is not None:
            yield m.start(), m.end(), _step(m[0], p), _size(word_p(m[0]))


def _cut(counts: dict[int, int], fdr: float) -> int:
    """The p-value size from which the Benjamini-Hochberg rule rejects."""
    total, seen, cut = sum(counts.values()), 0, _STEPS * 10 + 1
    for step in sorted(counts, reverse=True):
        seen += counts[step]
        if 10 ** (-step / 100) <= fdr * seen / total:
            cut = step
    return cut


def rejection_sizes(docs: DataFrame, fdr: float) -> tuple[int, int]:
    """The sizes of p-values from which runs count as structured, and from which they count as unlike words, over all runs of ``docs``."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int], int] = {}
        for batch in batches:
            for text in batch.column(0):
                for _, _, *sizes in random_runs(text.as_py(), known_spans(text.as_py())):
                    for key in enumerate(sizes):
                        counts[key] = counts.get(key, 0) + 1
        yield pa.RecordBatch.from_pydict({"test": pa.array([t for t, _ in counts], pa.int32()), "step": pa.array([s for _, s in counts], pa.int64()), "n": pa.array(counts.values(), pa.int64())})

    rows = docs.select("text").where(F.col("text").rlike("[A-Za-z0-9+/_-]{20}")).mapInArrow(steps, "test int, step long, n long").groupBy("test", "step").agg(F.sum("n").alias("n")).collect()
    structured, unlike = ({r["step"]: r["n"] for r in rows if r["test"] == test} for test in (0, 1))
    return _cut(structured, fdr), _cut(unlike, fdr)


def secret_spans(text: str | None, cuts: tuple[int, int]) -> list[Span]:
    """All spans of a text by start, then kind."""
    if not text:
        return []
    known = known_spans(text)
    structured, unlike = cuts
    spans = known + [(a, b, "random") for a, b, step, words in random_runs(text, known) if step < structured and words >= unlike]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, fdr: float = 0.05) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end), for every row."""
    cuts = rejection_sizes(docs, fdr)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t.as_py(), cuts)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def mask_secrets(docs: DataFrame, fdr: float = 0.05, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns and null texts stay."""
    cuts = rejection_sizes(docs, fdr)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for a, b, _ in secret_spans(text, cuts):
            if b > at:
                parts += [text[at:a], mask] if a >= at else []
                at = b
        return "".join(parts) + text[at:] if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array([masked(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
