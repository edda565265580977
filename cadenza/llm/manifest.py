"""Merkle manifest of a dataset: one digest for every document, source and the whole, with proofs.

Leaves of a source stand in order of their id, and every 16 consecutive digests, joined, become the
next one, until one is left for the source. The sources' digests form the same tree above them.

Time-forward processing builds the trees without random access. A node's label is the last leaf
below it, then its height, so children always come before their parent. Walking the leaves in order,
a task sends every digest to the label of its parent in a priority queue, and a node is ready when
the walk reaches its label. For the proofs the walk goes backwards: each node takes its own path to
the root from the queue and sends each child that path with the child's siblings in front.

A task holds whole subtrees of up to 4,096 leaves. What crosses a task's border is a message in a
table on shared storage, which Spark's shuffle brings to its label in order: that sorted exchange is
the external part of the queue. Each round shortens the trees by three levels, so 10^12 leaves take
four rounds. The queue in memory holds at most 16 messages for each of the three levels.

Defined results: a null field enters a leaf as ``-``, so all rows have leaves. The null source comes
first, as a source of its own. Rows with equal ids, or none, stand in order of their leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.common import id_remainder
from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

FANOUT = 16
_LETTER = "tree string, round int, last long, height int, place long, digest string, path array<string>"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes before it; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_order(rows: DataFrame, by: list[str], path: str) -> DataFrame:
    """Adds ``place``, the row's position in its ``tree`` in the order ``by``, and ``size``, the tree's number of rows.

    Rows are sorted over all tasks; no tree has to fit in one.
    """
    dealt = rows.repartitionByRange("tree", *by).sortWithinPartitions("tree", *by).withColumn("at", F.monotonically_increasing_id())
    dealt = save_table(dealt.withColumn("part", F.shiftright("at", 33)), path)
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return dealt.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def last_leaf(place: int, height: int, size: int) -> int:
    """Label of a node: the last leaf below it."""
    return min((place + 1) * FANOUT**height, size) - 1


def _rise(levels: int):
    """Leaves in order to the nodes above them, up to the border of the task's subtrees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple[int, int, int, str]] = []
        for batch in batches:
            made = []
            for tree, place, size, leaf in zip(*(batch.column(c).to_pylist() for c in ("tree", "place", "size", "digest"))):
                if size > 1:
                    heapq.heappush(queue, (last_leaf(place // FANOUT, 1, size), 1, place, leaf))
                while queue and queue[0][0] == place:
                    last, height, child, _ = queue[0]
                    node, children = child // FANOUT, []
                    while queue and queue[0][:2] == (last, height):
                        children.append(heapq.heappop(queue)[3])
                    made.append((tree, size, last, height, node, digest(*children), children))
                    if height < levels and size > FANOUT**height:
                        heapq.heappush(queue, (last_leaf(node // FANOUT, height + 1, size), height + 1, node, made[-1][5]))
            names = ["tree", "size", "last", "height", "place", "digest", "children"]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds)], names)

    return run


def _fall(finish, schema: pa.Schema):
    """Letters and nodes in falling order of their labels to ``finish(row, path, digest)`` for every leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple[int, int, int, tuple[str, ...], str]] = []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] is not None:
                    heapq.heappush(queue, (-row["last"], -row["height"], row["place"], tuple(row["path"]), row["digest"]))
                    continue
                *_, path, top = heapq.heappop(queue)
                if row["height"] == 0:
                    done.append(finish(row, path, top))
                    continue
                below, children = row["height"] - 1, row["children"]
                for i, _ in enumerate(children):
                    place = row["place"] * FANOUT + i
                    beside = ("".join(children[:i]), "".join(children[i + 1 :]))
                    heapq.heappush(queue, (-last_leaf(place, below, row["size"]), -below, place, beside + path, top))
            yield pa.RecordBatch.from_pylist(done, schema)

    return run


def fold(leaf: str, path: tuple[str, ...]) -> str:
    """The root that a leaf and its siblings, (left, right) level by level, lead to."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left, leaf, right)
    return leaf


def build(leaves: DataFrame, levels: int, folder: str) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """The leaves and nodes of every round, and the root of each tree with its label."""
    rounds, roots, span = [], [], FANOUT**levels
    while True:
        number = len(rounds)
        block = F.floor(F.col("place") / span)
        sorted_ = leaves.select("tree", "place", "size", "digest").repartition("tree", block).sortWithinPartitions("tree", "place")
        nodes = save_table(sorted_.mapInArrow(_rise(levels), "tree string, size long, last long, height int, place long, digest string, children array<string>"), f"{folder}/nodes-{number}")
        rounds.append((leaves, nodes))
        label = [F.lit(number).alias("round"), "last", "height", "place", "digest"]
        alone = leaves.where("size = 1").withColumns({"last": F.lit(0).cast("long"), "height": F.lit(0)})
        top = nodes.where((F.col("place") == 0) & (F.col("last") == F.col("size") - 1))
        roots += [alone.select("tree", *label)] if number == 0 else []
        roots.append(top.select("tree", *label))
        above = nodes.where((F.col("height") == levels) & (F.col("size") > span))
        if above.isEmpty():
            break
        leaves = above.select("tree", "place", F.ceil(F.col("size") / span).alias("size"), "digest", F.col("last").alias("below"))
    out = roots[0]
    for r in roots[1:]:
        out = out.union(r)
    return rounds, out


def deliver(rounds: list[tuple[DataFrame, DataFrame]], letters: DataFrame, levels: int, finish, schema: pa.Schema, out: str, folder: str) -> DataFrame:
    """Walks the rounds backwards from the ``letters`` to the roots, and returns what ``finish`` makes of each leaf."""

    def pass_on(number: int):
        def to_node(row: dict, path: tuple[str, ...], top: str) -> dict:
            return {"tree": row["tree"], "round": number - 1, "last": row["below"], "height": levels, "place": row["place"], "digest": top, "path": list(path)}

        return to_node

    letter = pa.schema([("tree", pa.string()), ("round", pa.int32()), ("last", pa.int64()), ("height", pa.int32()), ("place", pa.int64()), ("digest", pa.string()), ("path", pa.list_(pa.string()))])
    for number in range(len(rounds) - 1, -1, -1):
        leaves, nodes = rounds[number]
        leaves = leaves.withColumns({"last": F.col("place"), "height": F.lit(0)})
        rows = letters.where(F.col("round") == number).drop("round")
        rows = rows.unionByName(nodes.drop("digest"), allowMissingColumns=True).unionByName(leaves.drop("digest"), allowMissingColumns=True)
        # Letters to a node come before the node itself.
        rows = rows.repartition("tree", F.floor(F.col("last") / FANOUT**levels)).sortWithinPartitions("tree", F.desc("last"), F.desc("height"), F.col("path").isNull())
        if number == 0:
            return rows.mapInArrow(_fall(finish, schema), out)
        below = save_table(rows.mapInArrow(_fall(pass_on(number), letter), _LETTER), f"{folder}/letters-{number}")
        letters = letters.union(below)


def merkle_manifest(rows: DataFrame, keep_proofs: bool = False, levels: int = 3) -> DataFrame:
    """Proofs of all rows of ``id``, ``source``, ``leaf`` and ``seen``, the leaf of a copy that is checked against the manifest.

    Returns ``id``, ``leaf``, ``subroot`` (of the source), ``root``, ``proof_sha256`` (digest of all siblings joined),
    ``folded_root`` (what the copy leads to) and ``verified``. With ``keep_proofs``, ``proof`` has the digests left and right
    of the row's own, level by level: ``fold(leaf, proof)`` gives the root. A task walks subtrees of ``levels`` levels.
    """
    folder = new_run_dir(rows.sparkSession, "manifest")
    # Null comes first, and texts keep their order.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    leaves = save_table(rows.select(F.col("id").cast("long"), tree.alias("tree"), F.col("leaf").alias("digest"), "seen"), folder + "/leaves")
    leaves = save_table(in_order(leaves, ["id", "digest"], folder + "/sorted"), folder + "/places")
    rounds, roots = build(leaves, levels, folder + "/rows")
    sources = roots.select(F.lit("").alias("tree"), F.struct("tree", "round", "last", "height", "place").alias("to"), "digest")
    sources = save_table(in_order(sources.withColumn("name", F.col("to.tree")), ["name"], folder + "/sources-sorted"), folder + "/sources")
    above, top = build(sources, levels, folder + "/sources-tree")
    top = save_table(top.withColumn("path", F.array().cast("array<string>")), folder + "/root")
    found = top.first()
    root = found["digest"] if found else ""

    def to_source(row: dict, path: tuple[str, ...], _: str) -> dict:
        return row["to"] | {"path": list(path)}

    address = pa.schema([("tree", pa.string()), ("round", pa.int32()), ("last", pa.int64()), ("height", pa.int32()), ("place", pa.int64()), ("path", pa.list_(pa.string()))])
    letters = deliver(above, top, levels, to_source, address, _LETTER.replace("digest string, ", ""), folder + "/to-sources")
    subroots = roots.select("tree", "digest")
    letters = save_table(letters.join(subroots, "tree").select("tree", "round", "last", "height", "place", "digest", "path"), folder + "/letters")

    def prove(row: dict, path: tuple[str, ...], subroot: str) -> dict:
        folded = fold(row["seen"], path)
        proof = {"proof": list(path)} if keep_proofs else {}
        return {"id": row["id"], "leaf": row["leaf"], "subroot": subroot, "root": root, "proof_sha256": digest(*path), "folded_root": folded, "verified": folded == root} | proof

    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    kinds = [("id", pa.int64()), *[(t, pa.string()) for t in texts], ("verified", pa.bool_())] + [("proof", pa.list_(pa.string()))] * keep_proofs
    out = "id long, " + ", ".join(f"{t} string" for t in texts) + ", verified boolean" + ", proof array<string>" * keep_proofs
    first = (rounds[0][0].withColumn("leaf", F.col("digest")), rounds[0][1])
    return deliver([first, *rounds[1:]], letters, levels, prove, pa.schema(kinds), out, folder + "/to-rows")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every fifth document, by a hash of its id, has lost its capital letters."""
    docs = table(spark, folder, "documents")
    leaf = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = leaf(F.col("text"))
    seen = F.when(id_remainder("doc_id", 5) == 0, leaf(lowered)).otherwise(own)
    return merkle_manifest(docs.select(F.col("doc_id").alias("id"), "source", own.alias("leaf"), seen.alias("seen"))).withColumnRenamed("id", "doc_id")
