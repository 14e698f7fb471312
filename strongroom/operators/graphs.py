"""Iterative graph algorithms. Each iteration is written to scratch space to truncate lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strongroom.operators.rows import union_all
from strongroom.operators.sizes import choose_num_partitions
from strongroom.operators.skew import SALT, HotKeys, salted_join
from strongroom.sources.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``src``-``dst`` with its ``component``.

    The label is an arbitrary node in the component. In each iteration, every node takes two hops
    towards its highest-degree neighbour, with ties broken by a reseeded hash, and nodes that reach
    the same target are merged. The graph shrinks severalfold each time, so the iteration count
    scales with the logarithm of its size rather than with its diameter (based on randomised
    contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(_to_undirected_edges(edges))
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            one_hop = scratch.keep(_select_merge_targets(edges, seed=len(mappings)))
            two_hops = salted_join(
                one_hop.toDF("node", "via"), one_hop.toDF("via", "target"), "via"
            )
            mappings.append(scratch.keep(two_hops.drop("via")))
            edges = scratch.keep(_contract_edges(edges, mappings[-1]))

        # Propagate labels from the smallest graph to visit each node once, not once per iteration.
        labels = mappings.pop().toDF("node", "component")
        for mapping in reversed(mappings):
            joined = salted_join(
                mapping, labels.toDF("target", "component"), "target", "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, target) as component"
            )
        return materialize(labels)


def forest_roots(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node``, following ``parent`` within each key.

    Roots have a null parent, every other parent must exist as a node, and the graph must be
    acyclic. Pointer jumping doubles the distance covered in each iteration, and resolved nodes are
    not rewritten.
    """
    initial = nodes.selectExpr(
        "*",
        "coalesce(parent, node) as ancestor",
        "int(parent is not null) as depth",
        "parent is null as at_root",
    )
    with ScratchSpace(nodes.sparkSession) as scratch:
        current, resolved = scratch.keep(initial), []
        while not (unresolved := current.filter("not at_root")).isEmpty():
            ancestors = union_all([*resolved, current]).selectExpr(
                *keys,
                "node as ancestor",
                "ancestor as next",
                "depth as further",
                "at_root",
            )
            updated = salted_join(
                unresolved.drop("at_root"), ancestors, [*keys, "ancestor"]
            ).selectExpr(
                *nodes.columns,
                "next as ancestor",
                "depth + further as depth",
                "at_root",
            )
            resolved.append(current.filter("at_root"))
            current = scratch.keep(updated)
        result = union_all([*resolved, current])
        return materialize(
            result.selectExpr(*nodes.columns, "ancestor as root", "depth")
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges (``src``, ``dst``, ``weight``).

    Dangling nodes distribute their score across all nodes, so scores sum to 1. Each score is then
    a common base score plus the damped inflow, and an iteration needs only the inflows and their
    total. The edges are partitioned once and cached to avoid reshuffling them.
    """
    node_count = max(nodes.count(), 1)
    edges = materialize(edges)
    hot_keys = HotKeys(edges.select("src"))
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = salted_join(edges, out_weights, "src", hot=hot_keys)
    transitions = hot_keys.scatter(
        transitions.selectExpr("src", "dst", "weight / outgoing as share"), ["src"]
    )
    transitions = transitions.repartition(
        choose_num_partitions(edges), "src", SALT
    ).sortWithinPartitions("src", SALT)
    transitions.persist()

    base_score = 1 / node_count
    inflows = edges.selectExpr("dst as src", "0d as inflow").limit(0)
    try:
        with ScratchSpace(nodes.sparkSession) as scratch:
            for iteration in range(1, iterations + 1):
                joined = transitions.join(
                    hot_keys.copy(inflows, ["src"]), ["src", SALT], "left"
                )
                contribution = F.col("share") * (
                    base_score + damping * F.zeroifnull("inflow")
                )
                new_inflows = (
                    joined.groupBy("dst").agg(F.sum(contribution)).toDF("src", "inflow")
                )

                metrics = Observation()
                new_inflows = new_inflows.observe(
                    metrics, F.zeroifnull(F.sum("inflow")).alias("inflow")
                )
                checkpoint = materialize if iteration == iterations else scratch.keep
                inflows = checkpoint(new_inflows)
                base_score = (1 - damping * metrics.get["inflow"]) / node_count
    finally:
        transitions.unpersist()

    node_inflows = nodes.join(inflows.withColumnRenamed("src", "node"), "node", "left")
    return node_inflows.select(
        "node", (base_score + damping * F.zeroifnull("inflow")).alias("score")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    normalized = edges.selectExpr("least(src, dst) as src", "greatest(src, dst) as dst")
    return normalized.filter("src != dst").distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the highest-degree ``target`` among itself and its neighbours."""
    directed_edges = edges.selectExpr("stack(2, src, dst, dst, src) as (node, target)")
    tie_breaker = F.hash(F.lit(seed), "target") / 2**32
    degrees = directed_edges.groupBy("target").agg(
        (F.count("*") + tie_breaker).alias("pull")
    )
    self_targets = degrees.withColumn("node", F.col("target"))
    candidates = salted_join(
        directed_edges, degrees, "target", distinct=True
    ).unionByName(self_targets)
    return candidates.groupBy("node").agg(F.max_by("target", "pull").alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("src", "dst"):
        hot_keys = HotKeys(edges.select(endpoint))
        joined = salted_join(
            contracted, mapping.toDF(endpoint, "target"), endpoint, hot=hot_keys
        )
        contracted = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return _to_undirected_edges(contracted)
