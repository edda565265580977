"""A training mix with target weights over a tree of domains, languages and sources.

The token budget flows from the root down. Each node splits its budget among its children by
weight. A child that cannot use its share, because its documents would have to be read more than
``max_epochs`` times, takes what it can; its siblings share the rest by weight, and only what a
whole subtree cannot use moves up to the siblings of its parent. A leaf reads its documents in a
seeded order, new in each epoch, and takes the prefix that first reaches its budget.

The prefix is found without sorting a leaf: tokens are summed over 4,096 ranges of the seeded
hash, and only the documents of the range in which the budget ends are put in order. What goes
through Spark's driver, and to every executor, is a row for each leaf.

Defined results: a null in a level of the tree is a node of its own, ``unknown``. Texts that are
null or without a word have no tokens and are left out. Repeated rows count each time and enter
an epoch together. A node of weight 0 gives nothing, and its siblings take its share. An empty
table gives an empty mix.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.session import new_run_dir, save_table
from cadenza.sources.tables import table

Path = tuple[str, ...]
_RANGE_BITS = 12


def fill(budget: float, capacity: dict[Path, float], weight: dict[Path, float]) -> dict[Path, float]:
    """Split ``budget`` by weight so that none gets more than its capacity and shortages go to the others."""
    given = dict.fromkeys(capacity, 0.0)
    open_ = {k for k in capacity if weight[k] > 0 and capacity[k] > 0}
    while open_ and budget > 1e-9:
        total = sum(weight[k] for k in sorted(open_))
        full = {k for k in open_ if capacity[k] <= budget * weight[k] / total}
        for k in sorted(full or open_):
            given[k] = capacity[k] if full else budget * weight[k] / total
        if not full:
            break
        budget -= sum(capacity[k] for k in sorted(full))
        open_ -= full
    return given


def leaf_budgets(tokens: dict[Path, int], budget: float, weights: dict[Path, float], max_epochs: int) -> dict[Path, float]:
    """Tokens that each leaf gives to the mix. ``weights`` are relative among siblings, 1 where a node has none."""
    capacity: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, n in tokens.items():
        reaches = True  # nothing above a node of weight 0 can use its tokens
        for depth in range(len(leaf), -1, -1):
            capacity[leaf[:depth]] += n * max_epochs * reaches
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
                reaches = reaches and weights.get(leaf[:depth], 1.0) > 0
    given = {(): min(budget, capacity[()])}
    for depth in range(max(map(len, tokens), default=0)):
        for node in [n for n in given if len(n) == depth]:
            own = children[node]
            given |= fill(given[node], {k: capacity[k] for k in own}, {k: weights.get(k, 1.0) for k in own})
    return {leaf: given.get(leaf, 0.0) for leaf in tokens}


def mix(docs: DataFrame, levels: dict[str, Column], share: float = 0.5, weights: dict[Path, float] | None = None, max_epochs: int = 2, seed: int = 11, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of the mix's documents (all by default) with ``mix_path``, ``mix_tokens`` and ``mix_epoch`` (from 0).

    ``levels`` names the tree's levels from the top and says how to compute them; ``share`` is
    the budget as a part of all tokens. A document that several epochs read appears once for each.
    """
    spark = docs.sparkSession
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("unknown")) for c in levels.values()])
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text"))
    own = F.struct(*[c for c in columns or docs.columns if c not in ("mix_path", "mix_tokens", "mix_epoch")])
    counted = docs.select(own.alias("doc"), key.alias("key"), path.alias("path"), words.alias("tokens")).where("tokens > 0")
    counted = save_table(counted, new_run_dir(spark, "mix"))
    totals = {tuple(r["path"]): r["n"] for r in counted.groupBy("path").agg(F.sum("tokens").alias("n")).collect()}
    budgets = leaf_budgets(totals, share * sum(totals.values()), weights or {}, max_epochs)

    def for_leaves(rows: list, schema: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(rows, "path array<string>, " + schema))

    # The last epoch that a leaf begins is read up to a prefix; those before it are read in full.
    plan = [(list(leaf), int(b // totals[leaf]), float(b % totals[leaf])) for leaf, b in budgets.items() if b > 0]
    last = counted.join(for_leaves(plan, "full int, rest double"), "path").withColumn("order", F.xxhash64("key", "full", F.lit(seed)))
    last = last.withColumn("range", F.shiftright("order", 64 - _RANGE_BITS))
    earlier = W.partitionBy("path").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    sums = last.groupBy("path", "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    ends = sums.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("before < rest and before + n >= rest")
    ends = for_leaves(ends.select("path", "range", "before").collect(), "range long, before long")
    within = W.partitionBy("path").orderBy("order").rowsBetween(W.unboundedPreceding, W.currentRow)
    border = last.select("path", "range", "order", "tokens", "rest").join(ends, ["path", "range"]).withColumn("upto", F.col("before") + F.sum("tokens").over(within))
    stops = for_leaves(border.where("upto - tokens < rest").groupBy("path").agg(F.max("order")).collect(), "stop long")
    partial = F.when(F.col("order") <= F.col("stop"), F.array("full")).otherwise(F.array().cast("array<int>"))
    whole = F.when(F.col("full") > 0, F.sequence(F.lit(0), F.col("full") - 1)).otherwise(F.array().cast("array<int>"))
    chosen = last.join(stops, "path", "left").withColumn("epoch", F.explode(F.concat(whole, partial)))
    return chosen.select("doc.*", F.col("path").alias("mix_path"), F.col("tokens").alias("mix_tokens"), F.col("epoch").alias("mix_epoch"))


def document_levels() -> dict[str, Column]:
    """The tree for ``documents``: long or short form, then language, then source."""
    form = F.when(F.length("text") >= 2000, "long-form").otherwise("short-form")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The half-size mix of ``documents`` with equal weights at every node: which document is read in which epoch."""
    chosen = mix(table(spark, folder, "documents"), document_levels(), columns=["doc_id"])
    return chosen.select("doc_id", F.col("mix_path")[0].alias("domain"), F.col("mix_path")[1].alias("lang"), F.col("mix_path")[2].alias("source"), F.col("mix_epoch").alias("epoch"), F.col("mix_tokens").alias("tokens"))
