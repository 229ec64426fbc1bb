"""Connected components and PageRank implemented with iterative joins.

Intermediate results are checkpointed to the shared scratch directory, which truncates lineage and
limits recomputation after executor loss to a few iterations. Each checkpoint is deleted once the
next is written. Both algorithms run until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyhouse.operators.skew import Salting
from tallyhouse.scratch import ScratchSpace, cached, materialize
from tallyhouse.session import overridden

STEPS_PER_SAVE = 10

# Below this, task startup overhead exceeds the task's work in a PageRank iteration.
MIN_EDGES_PER_TASK = 20_000

# Keeps a task's partial aggregates under about 400 MB even if every edge has a distinct target.
MAX_EDGES_PER_TASK = 4_000_000

# Iterations have the same plan, so AQE replanning gains nothing and generated code can be reused.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph (``src``, ``dst``) to its component's minimum node.

    The minimum nodes, returned as ``root``, have no row of their own. In each iteration a node's
    *parent* is its smallest neighbour below itself. The node is relinked to its grandparent, and
    its other edges become edges between parents, similar to Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components" (2019). This shortens paths geometrically and
    never increases the edge count.
    """
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        current_edges = scratch.save(_orient_edges(edges, col("src"), col("dst")))
        while not (
            parents := scratch.save(_get_unconverged_parents(current_edges))
        ).isEmpty():
            previous_edges, current_edges = current_edges, scratch.save(
                _relink_to_parents(current_edges, parents)
            )
            scratch.free(previous_edges, parents)
        return materialize(current_edges, "roots")


def _orient_edges(rows: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    edges = rows.select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    return edges.filter(col("node") != col("root")).distinct()


def _get_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``node`` that has a parent and a degree greater than one."""
    endpoints = edges.union(edges.select("root", lit(None)))
    parent = when(count("*") > 1, F.min("root")).alias("parent")
    return endpoints.groupBy("node").agg(parent).dropna()


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Run one relinking iteration. Both inputs are materialized, so AQE handles join skew."""
    joined = edges.join(parents, "node", "left").join(
        parents.toDF("root", "above"), "root", "left"
    )
    new_src = when(col("parent") != col("root"), col("parent")).otherwise(col("node"))
    return _orient_edges(joined, new_src, coalesce("above", "root"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank per ``node`` of a graph (``src``, ``dst``, positive ``weight``).

    Returns ``score``, which sums to 1, and the node's total incoming weight ``in_weight``. The
    L1 error of the scores is at most ``tolerance``.

    Dangling nodes distribute their score uniformly, as teleportation does. The scores are
    therefore proportional to the solution of ``mass = 1 + damping * inflow(mass)``, which can be
    iterated without a global aggregate at each step.
    """
    with ScratchSpace(edges.sparkSession, "page-rank") as scratch:
        edges = scratch.save(edges)
        # Join and group on numeric surrogate keys, since node names can be arbitrarily long.
        nodes = scratch.save(
            _compute_node_weights(edges).withColumn("id", monotonically_increasing_id())
        )
        transitions = scratch.save(_build_transitions(edges, nodes))
        scratch.free(edges)
        scores = _iterate_pagerank(nodes, transitions, damping, tolerance, scratch)
        return materialize(
            nodes.join(scores, "id").select("node", "score", "in_weight"), "ranks"
        )


def _iterate_pagerank(
    nodes: DataFrame,
    moves: DataFrame,
    damping: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    spark = nodes.sparkSession
    num_partitions = _estimate_iteration_tasks(
        moves.count(), spark.sparkContext.defaultParallelism
    )
    settings = {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    with overridden(spark, settings):
        salting = Salting.measure(moves, ["id"])
    # Sort by target so each task finishes one aggregation key before looking up the next.
    moves = salting.scatter(moves).repartition(num_partitions, *salting.join_keys)
    moves = moves.sortWithinPartitions("target")
    masses = nodes.select("id", lit(1 / (1 - damping)).alias("mass"))
    # Cache the partitioned edges so that only the masses are shuffled.
    with overridden(spark, settings), cached(moves):
        previous_checkpoints = []
        while True:
            masses = scratch.save(_spread(masses, moves, salting, damping))
            scratch.free(*previous_checkpoints)
            previous_checkpoints = [masses]
            num_nodes, total_mass, l1_delta, dangling_mass = masses.agg(
                count("*"),
                F.sum("mass"),
                F.sum(F.abs(col("mass") - col("before"))),
                F.sum(when(col("dead_end"), col("mass")).otherwise(0.0)),
            ).first()
            if (
                not num_nodes
                or 2 * l1_delta / total_mass * damping / (1 - damping) <= tolerance
            ):
                return masses.select(
                    "id", (col("mass") / (total_mass or 1.0)).alias("score")
                )
            # At the fixed point, the mass lost per iteration equals the mass added. Rescaling to
            # enforce this removes the slowest-decaying error component.
            scale_factor = num_nodes / (
                (1 - damping) * total_mass + damping * dangling_mass
            )
            masses = masses.select("id", (col("mass") * scale_factor).alias("mass"))


def _estimate_iteration_tasks(num_edges: int, cores: int) -> int:
    """Estimate the fewest tasks that use all cores and fit in memory.

    Extra tasks increase shuffle size, since each emits a partial sum for every target it holds.
    """
    num_waves = num_edges // (cores * MAX_EDGES_PER_TASK) + 1
    return min(num_waves * cores, num_edges // MIN_EDGES_PER_TASK + 1)


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    outgoing = edges.select("src", "weight", lit(0)).toDF(
        "node", "out_weight", "in_weight"
    )
    incoming = edges.select("dst", lit(0), "weight")
    sum_exprs = (F.sum(name).alias(name) for name in ("out_weight", "in_weight"))
    return outgoing.union(incoming).groupBy("node").agg(*sum_exprs)


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build transitions from ``id`` to ``target`` with probability ``share``, plus self-loops.

    Each node gets a zero-weight self-loop, which retains nodes without incoming edges and carries
    the previous mass. Both inputs are materialized, so AQE handles join skew.
    """
    sources = nodes.select(col("node").alias("src"), "id", "out_weight")
    targets = nodes.select(col("node").alias("dst"), col("id").alias("target"))
    probability = (col("weight") / col("out_weight")).alias("share")
    transitions = (
        edges.join(sources, "src")
        .join(targets, "dst")
        .select("id", "target", probability)
    )
    self_loops = nodes.select(
        "id",
        col("id").alias("target"),
        lit(0.0).alias("share"),
        (col("out_weight") == 0).alias("dead_end"),
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _spread(
    masses: DataFrame, moves: DataFrame, salting: Salting, damping: float
) -> DataFrame:
    """Update ``mass`` for ``STEPS_PER_SAVE`` iterations; ``before`` holds the penultimate value."""
    updated_mass = (1 + damping * F.sum(col("mass") * col("share"))).alias("mass")
    convergence_exprs = (
        F.max(when(col("dead_end").isNotNull(), col("mass"))).alias("before"),
        F.max("dead_end").alias("dead_end"),
    )
    target = col("target").alias("id")
    for step in range(1, STEPS_PER_SAVE + 1):
        agg_exprs = (
            (updated_mass, *convergence_exprs)
            if step == STEPS_PER_SAVE
            else (updated_mass,)
        )
        sources = salting.replicate(masses.select("id", "mass")).hint("shuffle_hash")
        masses = moves.join(sources, salting.join_keys).groupBy(target).agg(*agg_exprs)
    return masses
