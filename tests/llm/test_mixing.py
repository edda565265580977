from collections import defaultdict

from pyspark.sql import functions as F

from cadenza.llm import mixing


def test_shortage_goes_to_siblings_before_ancestors():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    assert mixing.leaf_budgets(tokens, 200, {}, 1) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    tokens = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}
    assert mixing.leaf_budgets(tokens, 200, {}, 1) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 170}
    assert mixing.leaf_budgets(tokens, 100, {("a",): 3.0, ("b",): 1.0}, 2)[("b", "x")] == 40


def test_nodes_of_weight_zero_leave_the_budget_to_others():
    tokens = {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 1110}
    assert mixing.leaf_budgets(tokens, 500, {("a", "y"): 0.0}, 1) == {("a", "x"): 100, ("a", "y"): 0, ("b", "x"): 400}
    assert mixing.leaf_budgets(tokens, 500, {("a",): 0.0}, 1) == {("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 500}
    assert mixing.leaf_budgets(tokens, 5000, {("b", "x"): 0.0}, 1) == {("a", "x"): 100, ("a", "y"): 1000, ("b", "x"): 0}


def test_leaves_take_the_prefix_that_reaches_their_budget(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), "s" + str(min(i % 10, 4))) for i in range(3000)] + [(None, None, None), (1, "", "s1"), (2, "w w", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as n", "2 as rest")
    weights = {("s0",): 8.0, ("s4",): 1.0}
    out = mixing.mix(docs, {"source": F.col("source")}, 0.6, weights, 2).select("source", "mix_epoch", "mix_tokens", "doc_id").collect()
    tokens = defaultdict(int)
    for _, t, s in rows:
        tokens[(s or "unknown",)] += len((t or "").split())
    tokens = {k: v for k, v in tokens.items() if v}
    want = mixing.leaf_budgets(tokens, 0.6 * sum(tokens.values()), weights, 2)
    got = defaultdict(int)
    for r in out:
        got[(r["source"] or "unknown",)] += r["mix_tokens"]
    for leaf, budget in want.items():
        assert budget - 1e-6 <= got[leaf] < budget + 7
    assert len({(r["doc_id"], r["mix_epoch"]) for r in out if r["source"]}) == len([r for r in out if r["source"]])
    assert {r["mix_epoch"] for r in out} == {0, 1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, {"source": F.col("source")}).count() == 0
