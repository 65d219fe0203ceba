"""Graph operators over edge tables, written as iterated joins and aggregates.

Each iteration is one distributed join plus one aggregate; the working set is cut from its
lineage after every step (``cut_lineage``), so a lost executor recomputes one step and the
plans stay short however many levels the graph has. Nothing is collected to the driver except
the one-number emptiness or change test that ends the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.sources.store import cut_lineage


def distinct_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges ``src -> dst`` with both ends non-NULL, each distinct pair once, as (src, dst)."""
    return (
        df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .distinct()
    )


def transitive_closure(
    spark: SparkSession, edges: DataFrame, roots: DataFrame | None = None, nodes: DataFrame | None = None
) -> DataFrame:
    """Every (root, node) pair with ``node`` reachable from ``root`` by one or more edges.

    ``edges`` has columns (src, dst), distinct. ``min_depth`` is the fewest edges on a path. With
    ``roots`` (column ``root``) or ``nodes`` (column ``node``), only pairs of these are returned.

    Most nodes are ends, without edges of their own, and no path goes through one. So the search runs
    over the other nodes alone, breadth-first and semi-naive: step k joins only the pairs first reached at
    depth k-1 to the edges and keeps the pairs never seen before, so cycles end the search instead
    of repeating it. The ends are joined once, after it.
    """
    edges = cut_lineage(spark, edges)
    begun = edges if roots is None else edges.join(roots.select(F.col("root").alias("src")), "src", "left_semi")
    parents = edges.select(F.col("src").alias("dst")).distinct()
    inner = cut_lineage(spark, edges.join(parents, "dst", "left_semi").select("src", "dst"))
    first = begun.join(parents, "dst", "left_semi")
    known = frontier = cut_lineage(
        spark, first.select(F.col("src").alias("root"), F.col("dst").alias("node"), F.lit(1).alias("min_depth"))
    )
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        step = (
            frontier.select("root", F.col("node").alias("src"))
            .join(inner, "src")
            .select("root", F.col("dst").alias("node"))
            .distinct()
        )
        fresh = step.join(known.select("root", "node"), ["root", "node"], "left_anti")
        frontier = cut_lineage(spark, fresh.withColumn("min_depth", F.lit(depth)))
        known = known.unionByName(frontier)

    def wanted(pairs: DataFrame, column: str) -> DataFrame:
        return pairs if nodes is None else pairs.join(nodes.select(F.col("node").alias(column)), column, "left_semi")

    to_ends = wanted(edges.join(parents, "dst", "left_anti"), "dst")
    direct = to_ends if roots is None else to_ends.join(roots.select(F.col("root").alias("src")), "src", "left_semi")
    deeper = known.withColumnRenamed("node", "src").join(to_ends, "src")
    ends = (
        direct.select(F.col("src").alias("root"), F.col("dst").alias("node"), F.lit(1).alias("min_depth"))
        .unionByName(deeper.select("root", F.col("dst").alias("node"), (F.col("min_depth") + 1).alias("min_depth")))
        .groupBy("root", "node")
        .agg(F.min("min_depth").alias("min_depth"))
    )
    return wanted(known, "node").select("root", "node", "min_depth").unionByName(ends)


def reachable(spark: SparkSession, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Every ``node`` among ``starts`` or reachable from one of them, once; loops end by themselves.

    Each step follows the edges (src, dst) of the nodes that the last one found. A node is stored once,
    with the step that found it, whatever number of starts leads to it.
    """
    edges = cut_lineage(spark, edges)
    found = fresh = cut_lineage(spark, starts.select("node").where("node is not null").distinct())
    while not fresh.isEmpty():
        step = fresh.join(edges, fresh["node"] == edges["src"]).select(F.col("dst").alias("node")).distinct()
        fresh = cut_lineage(spark, step.join(found, "node", "left_anti"))
        found = found.unionByName(fresh)
    return found


def edges_to_loops(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The distinct ``edges`` that lead to a loop; with ``src`` and ``dst`` exchanged, those that come from one.

    Each round takes away the edges that end where no edge goes on. A round is one join over the edges
    still left, and there are as many rounds as the longest path outside loops has edges.
    """
    left = cut_lineage(spark, edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    before, now = -1, left.count()
    while now and now != before:
        goes_on = left.select(F.col(src).alias(dst)).distinct()
        left = cut_lineage(spark, left.join(goes_on, dst, "left_semi").select("src", "dst"))
        before, now = now, left.count()
    return left


def cycle_nodes(closure: DataFrame) -> DataFrame:
    """Nodes that reach themselves, with the fewest edges back (``cycle_length``)."""
    return closure.where(F.col("root") == F.col("node")).select(
        F.col("root").alias("node"), F.col("min_depth").alias("cycle_length")
    )


def longest_paths(spark: SparkSession, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Length of the longest path starting at each of ``nodes`` (column ``node``) in a DAG.

    ``edges`` (src, dst) must reach no cycle from ``nodes``. Height iteration: a node with edges starts
    at 1, any other at 0, and each round sets ``height(v) = 1 + max height(child)``; a child that is not
    among ``nodes`` is a leaf of height 0, so its edges take no part in the rounds. After as many rounds
    as the longest path nothing changes and the loop ends.
    """
    edges = cut_lineage(spark, edges)
    nodes = nodes.select("node").distinct()
    starting = edges.select(F.col("src").alias("node")).distinct().withColumn("height", F.lit(1))
    heights = nodes.join(starting, "node", "left").select("node", F.coalesce("height", F.lit(0)).alias("height"))
    heights = cut_lineage(spark, heights)
    edges = cut_lineage(spark, edges.join(heights.select(F.col("node").alias("dst")), "dst", "left_semi"))
    while True:
        raised = (
            edges.join(heights.select(F.col("node").alias("dst"), "height"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg((F.max("height") + 1).alias("_up"))
        )
        nxt = cut_lineage(
            spark,
            heights.join(raised, "node", "left").select(
                "node",
                F.greatest(F.col("height"), F.coalesce(F.col("_up"), F.lit(0))).alias("height"),
                (F.coalesce(F.col("_up"), F.lit(0)) > F.col("height")).alias("_changed"),
            ),
        )
        changed = not nxt.where("_changed").isEmpty()
        heights = nxt.drop("_changed")
        if not changed:
            return heights


def connected_components(spark: SparkSession, membership: DataFrame) -> DataFrame:
    """Connected components of items linked through shared groups, labelled by smallest item.

    ``membership`` has columns (item, grp): an item belongs to zero or more groups, and two
    items are linked when they share a group. The graph is kept bipartite (item - group), so a
    group of n members costs n rows, never n² pairs. Each round sends every group the smallest
    label of its members (a partial, map-side ``min``, so a group holding a third of the rows
    is no hot task) and every item the smallest label of its groups, until no label moves.
    Returns (item, label) for every item with at least one group.
    """
    membership = cut_lineage(spark, membership.select("item", "grp").distinct())
    labels = cut_lineage(spark, membership.select("item").distinct().withColumn("label", F.col("item")))
    while True:
        group_label = (
            membership.join(labels, "item").groupBy("grp").agg(F.min("label").alias("glabel"))
        )
        item_label = membership.join(group_label, "grp").groupBy("item").agg(
            F.min("glabel").alias("new_label")
        )
        nxt = cut_lineage(
            spark,
            labels.join(item_label, "item").select(
                "item",
                F.least("label", "new_label").alias("label"),
                (F.col("new_label") < F.col("label")).alias("_changed"),
            ),
        )
        changed = not nxt.where("_changed").isEmpty()
        labels = nxt.drop("_changed")
        if not changed:
            return labels


def link_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of a graph given by its ``links`` (a, b): returns (node, label).

    The label is the smallest node of the component. Each round merges every node into its
    smallest neighbour and keeps only links between what is left, so nodes whose order is
    arbitrary, such as hashes or GUIDs, need about log(nodes) rounds. Joins are between stored
    tables, which adaptive execution can split at a hot node.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = cut_lineage(spark, links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = cut_lineage(spark, nodes.withColumn("label", F.col("node")))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        merged = ends.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("near"))
        merged = cut_lineage(spark, merged.select("node", F.least("node", "near").alias("into")))
        of_a = merged.select(F.col("node").alias("a"), F.col("into").alias("at_a"))
        of_b = merged.select(F.col("node").alias("b"), F.col("into").alias("at_b"))
        links = cut_lineage(
            spark,
            links.join(of_a, "a")
            .join(of_b, "b")
            .where("at_a <> at_b")
            .select(F.least("at_a", "at_b").alias("a"), F.greatest("at_a", "at_b").alias("b"))
            .distinct(),
        )
        labels = cut_lineage(
            spark,
            labels.join(merged.withColumnRenamed("node", "label"), "label", "left").select(
                "node", F.coalesce("into", "label").alias("label")
            ),
        )
    return labels


def dag_sums(spark: SparkSession, edges: DataFrame, leaves: DataFrame, measures: list[str]) -> DataFrame:
    """Sum leaf measures up a DAG: each parent gets the sum of its children's values.

    ``edges`` (src, dst) must reach no cycle from any ``src``; each distinct edge counts once.
    ``leaves`` has ``node`` and the ``measures`` columns for nodes that are no ``src``; a leaf
    without a row counts as NULL measures. A parent's value is the sum over its children, so
    a leaf reached along k paths counts k times (two sub-assemblies that both hold a part
    need two of it). Each round settles the parents whose children are all settled, so the
    loop runs as many rounds as the longest path; a round is one join and one grouped
    aggregate over the edges of unsettled parents. Returns (node, measures...) for every
    parent.
    """
    edges = cut_lineage(spark, edges.select("src", "dst").distinct())
    pending = cut_lineage(spark, edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_deg")))
    leaf_nodes = edges.select(F.col("dst").alias("node")).distinct().join(pending, "node", "left_anti")
    settled = cut_lineage(
        spark, leaf_nodes.join(leaves.select("node", *measures), "node", "left").withColumn("_leaf", F.lit(True))
    )
    while not pending.isEmpty():
        ready = (
            edges.join(pending.select(F.col("node").alias("src"), "_deg"), "src")
            .join(settled.select(F.col("node").alias("dst"), *measures), "dst")
            .groupBy(F.col("src").alias("node"), "_deg")
            .agg(F.count(F.lit(1)).alias("_done"), *[F.sum(m).alias(m) for m in measures])
            .where(F.col("_done") == F.col("_deg"))
            .select("node", *measures, F.lit(False).alias("_leaf"))
        )
        ready = cut_lineage(spark, ready)
        if ready.isEmpty():
            raise ValueError("dag_sums: the edges reach a cycle")
        settled = cut_lineage(spark, settled.unionByName(ready))
        pending = cut_lineage(spark, pending.join(ready.select("node"), "node", "left_anti"))
    return settled.where(~F.col("_leaf")).select("node", *measures)
