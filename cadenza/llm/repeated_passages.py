"""Removes passages that already occurred earlier in the corpus, byte by byte, with suffix arrays.

A string of ``LENGTH`` bytes that starts at two places is repeated at the later one: in the document
with the larger id, or further on in the same document. Every byte under a repeated string goes.

Equal strings have to meet in one task. Of the 20-byte grams in each string, the one with the
smallest hash is its anchor, so equal strings have equal anchors. A piece is an anchor with all
strings around it that could have chosen it. Equal pieces are settled by their first occurrence.
Where an anchor has different pieces, these are cut into 8-byte blocks counted from the anchor,
and the suffix array over the blocks (``suffix_groups``) brings equal strings together; the bytes
at both ends that do not fill a block are compared last. An anchor with very many pieces is dealt
out by narrow strips of its pieces, which meet only if their common middle is equal.

Defined results: a null text is empty. Matches never cross documents. Rows with equal id and text
are one document and get the same result; texts that share an id are ordered by a hash; a null id
comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.common import save_and_free
from cadenza.llm.suffix_groups import suffix_array
from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

LENGTH = 100
_GRAM = 20
_LEFT = LENGTH - _GRAM  # bytes of a piece before its anchor; LENGTH bytes follow from the anchor on
_BLOCK = 8
_INNER = (LENGTH - _BLOCK + 1) // _BLOCK  # whole blocks inside every string, wherever it starts
_BLOCKS = -(-(_LEFT + LENGTH) // _BLOCK)
_STRIP = 3  # string starts in one strip of a crowded anchor's piece
_CHUNK = 1 << 20
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    n = 1
    while 2 * n <= width:
        x, n = pick(x[:-n], x[n:]), 2 * n
    return pick(x[: len(x) - (width - n)], x[width - n :]) if n < width else x


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in texts that lie end to end in ``data``."""
    places, hashes, lengths = [], [], np.diff(ends, prepend=0)
    for begin in range(0, len(data) - LENGTH + 1, _CHUNK):
        part = data[begin : begin + _CHUNK + LENGTH - 1]
        sums, n = {1: _BYTE_CODES[part]}, 1
        while 2 * n <= _GRAM:
            sums[2 * n] = (sums[n][:-n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) ^ (sums[n][n:] >> np.uint64(7)) + sums[n][n:]
            n *= 2
        rest = sums[_GRAM - n][n:]
        gram = sums[n][: len(rest)] * np.uint64(0xC2B2AE3D27D4EB4F) + rest
        gram = (gram ^ (gram >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
        least = _slide(gram, _LEFT + 1, np.minimum)
        stop = begin + len(least)
        inside = np.minimum(ends, stop) - np.minimum(np.maximum(ends - lengths, begin), np.minimum(ends, stop))
        inside[ends <= begin] = 0
        least = np.where(np.repeat(ends, inside) - np.arange(begin, stop) >= LENGTH, least, np.uint64(0))
        # A gram is an anchor if it equals the smallest one of any string that holds it.
        edge = np.zeros(_LEFT, np.uint64)
        found = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), _LEFT + 1, np.maximum) == gram)
        places.append(found + begin)
        hashes.append(gram[found])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and where each value ends."""
    values = [t.as_py() for t in texts]
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([len(v) for v in values], dtype=np.int64)


_SPOTS = "anchor long, piece long, doc long, tag long, place int, begin int, end int"


def _find_spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's first occurrence in the batch; later ones are known repeats and have no anchor."""
    for batch in batches:
        data, ends = _flat(batch.column(2))
        places, hashes = anchors(data, ends)
        if not len(places):
            continue
        owner = np.searchsorted(ends, places, side="right")
        start = np.concatenate([[0], ends[:-1]])[owner]
        low, high = np.maximum(places - _LEFT, start), np.minimum(places + LENGTH, ends[owner])
        view, digest = data.tobytes(), xxhash.xxh3_64_intdigest
        piece = np.array([digest(view[a:b], p - a) for a, b, p in zip(low.tolist(), high.tolist(), places.tolist())], np.uint64)
        doc, tag = (batch.column(i).to_numpy()[owner] for i in (0, 1))
        order = np.lexsort((places, tag, doc, piece, hashes))
        same = np.r_[False, (np.diff(piece[order]) == 0) & (np.diff(hashes[order]) == 0)]
        where = [x[order] for x in (doc, tag, places - start)]
        # A repeated row is the same document again, not a repeat.
        again = np.logical_and.reduce([np.r_[False, np.diff(x) == 0] for x in where]) & same
        lead = np.maximum.accumulate(np.where(~same, np.arange(len(same)), 0))
        first = np.zeros(len(order), bool)
        first[order] = np.logical_and.reduce([x == x[lead] for x in where])
        # Rows are stored in the order of the texts, where neighbours compress well.
        keep = np.sort(order[~again])
        here = (hashes.view(np.int64), piece.view(np.int64), doc, tag, places - start, low - start, high - start)
        columns = [pa.array(x[keep], t) for x, t in zip(here, [pa.int64()] * 4 + [pa.int32()] * 3)]
        columns[0] = pa.array(hashes.view(np.int64)[keep], pa.int64(), mask=~first[keep])
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SPOTS.split(", ")])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes around each anchor asked for, padded to whole blocks; strips of them where the anchor is crowded."""
    for batch in batches:
        rows: list[tuple] = []
        for doc, tag, text, spots in zip(*(c.to_pylist() for c in batch.columns)):
            for s in spots:
                begin, end, origin = s["begin"], s["end"], s["place"] - _LEFT
                if not s["crowded"]:
                    rows.append((s["anchor"], doc, tag, origin, begin - origin, end - origin, text[begin:end]))
                    continue
                for low in range(0, _LEFT + 1, _STRIP):
                    a, b = max(begin, origin + low), min(end, origin + low + LENGTH + _STRIP - 1)
                    if b - a >= LENGTH:
                        middle = text[max(0, origin + low + _STRIP - 1) : origin + low + LENGTH]
                        rows.append((xxhash.xxh3_64_intdigest(middle, low) - 2**63, doc, tag, origin + low, a - origin - low, b - origin - low, text[a:b]))
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_pylist([dict(zip(_CUT.names, r)) for r in rows], _CUT)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(_CUT.names, r)) for r in rows], _CUT)


_CUT = pa.schema([("cell", pa.int64()), ("doc", pa.int64()), ("tag", pa.int64()), ("origin", pa.int32()), ("low", pa.int32()), ("high", pa.int32()), ("bytes", pa.binary())])


def repeated_starts(blocks: np.ndarray, low: np.ndarray, high: np.ndarray, document: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """For pieces (rows of 8-byte blocks, of which the bytes low to high count): whether the string at each start occurs at an earlier place.

    ``document`` numbers the texts in corpus order; ``origin`` is where the row begins in its text. Pieces may overlap.
    """
    rows, wide = blocks.shape
    _, names = np.unique(blocks, return_inverse=True)
    names = names.reshape(-1)
    order = np.array(suffix_array(names.tolist()), np.int64)
    order = order[order % wide <= wide - _INNER]
    equal = np.ones(max(0, len(order) - 1), bool)
    for t in range(_INNER):
        equal &= names[order[1:] + t] == names[order[:-1] + t]
    group = np.concatenate([[0], np.cumsum(~equal)])[: len(order)]
    shared = np.bincount(group, minlength=1)[group] > 1 if len(order) else np.zeros(0, bool)
    order, group = order[shared], group[shared]
    row, block = order // wide, order % wide
    around = np.zeros((rows, wide + 3), np.uint64)
    around[:, 1 : wide + 1] = blocks
    found = np.zeros((rows, wide * _BLOCK), bool)
    rest = LENGTH - _INNER * _BLOCK
    first_bytes = [np.uint64((1 << 8 * n) - 1) for n in range(_BLOCK + 1)]
    for before in range(_BLOCK):
        start = block * _BLOCK - before
        fits = (start >= low[row]) & (start + LENGTH <= high[row])
        r, b, g, s = row[fits], block[fits], group[fits], start[fits]
        after = rest - before
        left = around[r, b] & ~first_bytes[_BLOCK - before]
        right = around[r, b + _INNER + 1] & first_bytes[min(_BLOCK, after)]
        last = around[r, np.minimum(b + _INNER + 2, wide + 2)] & first_bytes[max(0, after - _BLOCK)]
        place = document[r] << 32 | origin[r] + s + LENGTH
        by = np.lexsort((place, last, right, left, g))
        new = np.ones(len(by), bool)
        new[1:] = False
        for key in (last, right, left, g):
            new[1:] |= key[by[1:]] != key[by[:-1]]
        leader = place[by][np.flatnonzero(new)][np.cumsum(new) - 1]
        later = by[place[by] != leader]
        found[r[later], s[later]] = True
    return found


def may_repeat(cell: np.ndarray, blocks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a row shares, within its cell, the whole blocks that a string at some start must hold."""
    kept = np.zeros(len(cell), bool)
    for begin in range(_LEFT // _BLOCK + 1):
        inside = np.flatnonzero((begin * _BLOCK >= low) & ((begin + _INNER) * _BLOCK <= high))
        key = cell[inside].astype(np.uint64)
        for column in blocks[inside, begin : begin + _INNER].T:
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + column
        _, at, times = np.unique(key, return_inverse=True, return_counts=True)
        kept[inside[times[at] > 1]] = True
    return kept


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches arrive sorted by cell; whole cells are searched together, some thousand pieces at a time. Copies are repeats as they stand."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        doc, tag, origin, low, high = (rows.column(c).to_numpy() for c in ("doc", "tag", "origin", "low", "high"))
        by = np.lexsort((origin, tag, doc))
        doc, tag, origin, low, high = (x[by].astype(np.int64) for x in (doc, tag, origin, low, high))
        document = np.cumsum(np.r_[0, (np.diff(doc) != 0) | (np.diff(tag) != 0)])
        texts = rows.column("bytes").take(pa.array(by)).to_pylist()
        padded = b"".join((b"\0" * a + t).ljust(_BLOCKS * _BLOCK, b"\0") for a, t in zip(low.tolist(), texts))
        blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCKS)
        some = may_repeat(rows.column("cell").to_numpy()[by], blocks, low, high)
        doc, tag, origin = doc[some], tag[some], origin[some]
        starts = repeated_starts(blocks[some], low[some], high[some], document[some], origin)
        edge = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1] - 1 + LENGTH
        return ranges(doc[row], tag[row], origin[row] + begin, origin[row] + end)

    def ranges(doc: np.ndarray, tag: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(tag), pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["doc", "tag", "begin", "end"])

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        is_first = batch.column("is_first").to_numpy(zero_copy_only=False)
        doc, tag, origin, low, high = (batch.column(c).to_numpy()[~is_first] for c in ("doc", "tag", "origin", "low", "high"))
        yield ranges(doc, tag, origin + low, origin + high)
        if not is_first.any():
            continue
        kept.append(batch.filter(pa.array(is_first)))
        if sum(b.num_rows for b in kept) >= 10_000:
            rows = pa.Table.from_batches(kept)
            cell = rows.column("cell").to_numpy()
            if cut := int(np.searchsorted(cell, cell[-1])):
                yield found(rows.slice(0, cut))
                kept = rows.slice(cut).to_batches()
    if kept:
        yield found(pa.Table.from_batches(kept))


def repeated_ranges(texts: DataFrame, folder: str, crowded: int = 5_000) -> DataFrame:
    """``doc``, ``tag`` and byte ranges ``begin`` to ``end`` that are repeated; ``texts`` has doc, tag and binary text."""
    spots = save_table(texts.mapInArrow(_find_spots, _SPOTS), folder + "/spots")
    at_anchor = W.partitionBy("anchor")
    in_order = W.partitionBy("anchor", "piece").orderBy("doc", "tag", "place")
    lead = F.first(F.struct("doc", "tag", "place")).over(in_order)
    met = (
        spots.where("anchor is not null").repartition("anchor")
        .withColumn("is_first", lead == F.struct("doc", "tag", "place"))
        .withColumn("several", F.min("piece").over(at_anchor) != F.max("piece").over(at_anchor))
        .withColumn("pieces", F.sum(F.col("is_first").cast("long")).over(at_anchor))
        .where("several or not is_first")
    )
    met = save_and_free(met, folder + "/met")
    asked = met.where("is_first").groupBy("doc", "tag").agg(F.collect_set(F.struct("anchor", "place", "begin", "end", (F.col("pieces") > crowded).alias("crowded"))).alias("spots"))
    cut = texts.join(asked, ["doc", "tag"]).select("doc", "tag", "text", "spots").mapInArrow(_cut_pieces, "cell long, doc long, tag long, origin int, low int, high int, bytes binary")
    # Equal strips of a crowded anchor: the first one stands for all, the others are repeats. The window leaves its rows sorted by cell.
    same = W.partitionBy("cell", "low", "bytes").orderBy("doc", "tag", "origin")
    is_first = F.first(F.struct("doc", "tag", "origin")).over(same) == F.struct("doc", "tag", "origin")
    cut = cut.repartition("cell").sortWithinPartitions("cell", "low", "bytes", "doc", "tag", "origin").withColumn("is_first", is_first)
    searched = cut.withColumn("bytes", F.when(F.col("is_first"), F.col("bytes"))).mapInArrow(_search, "doc long, tag long, begin int, end int")
    known = spots.where("anchor is null").select("doc", "tag", "begin", "end")
    found = known.union(met.where("not is_first").select("doc", "tag", "begin", "end")).union(searched)
    return save_and_free(found, folder + "/ranges")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            runs: list[list[int]] = []
            for r in sorted((r["begin"], r["end"]) for r in ranges or ()):
                if runs and r[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], r[1])
                else:
                    runs.append(list(r))
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"begin": a, "end": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))], ["doc_id", "text", "kept", "removed"])


def without_repeats(docs: DataFrame, crowded: int = 5_000) -> DataFrame:
    """``doc_id``, the ``text`` as bytes, the bytes ``kept`` of it, and the ranges ``removed``, for every row."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("tag"), "text")
    ranges = repeated_ranges(rows.select("doc", "tag", "text"), new_run_dir(docs.sparkSession, "repeats"), crowded)
    by_doc = ranges.groupBy("doc", "tag").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    return rows.join(by_doc, ["doc", "tag"], "left").select("doc_id", "text", "ranges").mapInArrow(_cut_out, "doc_id long, text binary, kept binary, removed array<struct<begin:int,end:int>>")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occurred earlier are removed: sizes and a digest."""
    out = without_repeats(table(spark, folder, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return out.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
