"""Circuit graph: connected components, hop distance from core elements and
single points of failure.

All run as iterated DataFrame joins and aggregations. Each round's result
is written to the shared folder to cut the plan lineage, and
the loop stops on a scalar convergence test.

Components use the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which need
O(log^2 n) rounds whatever the graph's diameter. Hop distance is a
breadth-first search that needs one round per hop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ossmill.config import new_run_dir


def undirected_edges(circuits: DataFrame) -> DataFrame:
    """Distinct undirected edges (u < v) between element ids; self-loops dropped."""
    e = circuits.where(F.col("source_element_id").isNotNull() & F.col("target_element_id").isNotNull())
    a, b = F.col("source_element_id"), F.col("target_element_id")
    return e.where(a != b).select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def graph_nodes(circuits: DataFrame) -> DataFrame:
    e = circuits.where(F.col("source_element_id").isNotNull() & F.col("target_element_id").isNotNull())
    return (
        e.select(F.col("source_element_id").alias("node"))
        .unionByName(e.select(F.col("target_element_id").alias("node")))
        .distinct()
    )


def _cut(df: DataFrame) -> DataFrame:
    folder = new_run_dir(df.sparkSession, "graph")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two sets of edges are equal. Neither may repeat an edge."""
    lone = a.unionByName(b).groupBy("u", "v").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    return lone.agg(F.count(F.lit(1)).alias("n")).first()["n"] == 0


def component_labels(edges: DataFrame) -> DataFrame:
    """Per node of the edges (u, v): node and component, the smallest node it is linked with.

    Nodes can be of any type that has an order. A node whose only edges lead to itself is left out.
    """
    links = edges.where(F.col("u") != F.col("v"))
    edges = _cut(links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    while True:
        small = _cut(_small_star(_large_star(edges)))
        if _same(small, edges):
            break
        edges = small
    # Converged: every edge points from a node to its component's minimum.
    labels = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    least = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return labels.unionByName(least)


def connected_components(circuits: DataFrame) -> DataFrame:
    """Per node: component_id (smallest element id in its component) and component_size."""
    labels = component_labels(undirected_edges(circuits)).toDF("element_id", "component_id")
    nodes = graph_nodes(circuits).withColumnRenamed("node", "element_id")
    labelled = nodes.join(labels, "element_id", "left").select(
        "element_id", F.coalesce("component_id", "element_id").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("element_id", "component_id", "component_size")


def hop_distance(circuits: DataFrame, is_core) -> DataFrame:
    """Per node reachable from a core node: least hops to a core node and the
    smallest core id at that distance."""
    edges = undirected_edges(circuits)
    adj = _cut(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    nodes = graph_nodes(circuits)
    frontier = _cut(
        nodes.where(is_core(F.col("node"))).select(
            F.col("node").alias("element_id"), F.lit(0).alias("hops"), F.col("node").alias("nearest_core")
        )
    )
    reached = [frontier]
    while not frontier.isEmpty():
        # A neighbour of the last frontier was reached in the frontier before it, in the last one, or is new.
        recent = reached[-1].select("element_id") if len(reached) == 1 else (
            reached[-1].select("element_id").unionByName(reached[-2].select("element_id")))
        frontier = _cut(
            frontier.join(adj, frontier["element_id"] == adj["u"])
            .groupBy(F.col("v").alias("element_id"))
            .agg(F.min("nearest_core").alias("nearest_core"))
            .join(recent, "element_id", "left_anti")
            .select("element_id", F.lit(len(reached)).alias("hops"), "nearest_core")
        )
        reached.append(frontier)
    return reduce(DataFrame.unionByName, reached).select("element_id", F.col("hops").cast("int").alias("hops"), "nearest_core")


def _rings(tree: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links (u, v) between nodes whose tree edges lie on a common ring.

    ``tree`` has node, parent (NULL for core elements) and hops; ``pairs`` has the edges (a, b) outside
    the tree with their hops. Every such edge closes a ring that climbs from
    both ends to where they meet. All rings climb together, level by level
    from the outermost, and rings that come to share a pair go on as one.
    """
    at = tree.select("node", "parent", "hops")
    # An edge whose ends differ in level starts at the inner one's level, linked to the outer one below it.
    slanted = pairs.where("ha > hb").join(at.select(F.col("node").alias("a"), "parent"), "a")
    links = [slanted.select(F.col("a").alias("u"), F.col("parent").alias("v"))]
    level_pairs = _cut(
        pairs.where("ha = hb").select("a", "b", F.col("ha").alias("hops"))
        .unionByName(slanted.select(F.col("parent").alias("a"), "b", F.col("hb").alias("hops")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "hops").where("a <> b").distinct())
    level = level_pairs.agg(F.max("hops")).first()[0]
    climbing = level_pairs.limit(0)
    while level is not None and level >= 0:
        here = level_pairs.where(F.col("hops") == level).unionByName(climbing).distinct()
        above = at.where(F.col("hops") == level)
        met = _cut(
            here.join(above.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(above.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b"))
        apart = met.where("pa <> pb")
        links += [met.select(F.col("a").alias("u"), F.col("b").alias("v")),
                  apart.select(F.col("a").alias("u"), F.col("pa").alias("v")), apart.select(F.col("b").alias("u"), F.col("pb").alias("v"))]
        climbing = apart.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"), F.lit(level - 1).alias("hops"))
        level -= 1
    return reduce(DataFrame.unionByName, links)


def single_points_of_failure(circuits: DataFrame, is_core) -> DataFrame:
    """Per element that loses every path to the core when one other element
    fails: element_id and cut_element_id, the nearest such element.

    In the tree of shortest ways to the core, an element stays connected
    around its parent if its tree edge lies on a ring that passes the parent
    by. Tree edges on common rings form blocks, and what lies in a block
    depends on the block's innermost element alone. Core elements hang on one
    common root, so a ring may lead over two of them. Takes one round per hop.
    """
    reached = _cut(hop_distance(circuits, is_core).select(F.col("element_id").alias("node"), "hops"))
    edges = undirected_edges(circuits)
    both = _cut(
        edges.join(reached.select(F.col("node").alias("u"), F.col("hops").alias("hu")), "u")
        .join(reached.select(F.col("node").alias("v"), F.col("hops").alias("hv")), "v"))
    # Every edge from its outer to its inner end.
    inward = both.select(*(F.when(F.col("hu") >= F.col("hv"), F.col(x)).otherwise(F.col(y)).alias(n)
                           for x, y, n in (("u", "v", "a"), ("v", "u", "b"), ("hu", "hv", "ha"), ("hv", "hu", "hb"))))
    parents = inward.where("ha > hb").groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
    tree = _cut(reached.join(parents, "node", "left").select("node", "parent", "hops"))
    outside = inward.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("b")), ["a", "b"], "left_anti")
    blocks = component_labels(_rings(tree, outside))
    placed = tree.join(blocks, "node", "left").withColumn("component", F.coalesce("component", "node"))
    tops = placed.groupBy("component").agg(F.min_by("parent", "hops").alias("top"), F.min("hops").alias("top_hops"))
    found = placed.where("hops > 0").join(tops.where("top_hops > 0"), "component")
    return found.select(F.col("node").alias("element_id"), F.col("top").alias("cut_element_id"))
