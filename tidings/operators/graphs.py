"""Graph algorithms built on iterative joins, checkpointed to shared storage to truncate lineage."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.sources.storage import IterationCheckpointer, materialize

# PageRank runs this many iterations per job before it checkpoints and tests for convergence.
_PASSES_PER_JOB = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` in the edges ``(a, b)``, ignoring self-loops.

    The label is one of the component's nodes. Each iteration contracts every node into its minimum
    neighbour and keeps only the edges between different groups. Iterations alternate between
    natural node order, which collapses stars in one step, and hash order, which shortens any chain
    by a constant factor. The number of iterations is logarithmic in the component size.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(_normalize_edges(edges))
    mappings = []
    for iteration in itertools.count():
        if edges.isEmpty():
            break
        mappings.append(
            materialize(
                _min_neighbours(edges, seed=iteration if iteration % 2 else None)
            )
        )
        edges = checkpointer.advance(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    if not mappings:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        order = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        return F.struct(order.alias("order"), F.col(endpoint).alias("name"))

    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    return endpoints.groupBy("node").agg(
        F.min(F.least(build_sort_key("a"), build_sort_key("b")))["name"].alias(
            "component"
        )
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank of every ``node``, given edges ``(origin, target, weight)``.

    Teleport mass, which includes the entire rank of dangling nodes, is distributed uniformly. It
    only scales the solution, so it is computed once per job rather than in every iteration. The
    loop stops when an iteration's L1 change is at most ``tolerance`` times the total rank.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_transition_weights(nodes, edges, damping))
    self_loops = transitions.dropna(subset="unlinked")
    ranks = self_loops.select(F.col("origin").alias("node"), F.lit(1.0).alias("rank"))
    teleport_rank = self_loops.agg(F.avg("unlinked")).first()[0]
    if teleport_rank is None:
        return ranks
    rank = F.col("rank")
    agg_exprs = (
        F.sum(rank),
        F.sum(F.abs(rank - F.col("before"))),
        F.avg(rank * F.col("unlinked")),
    )
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_PASSES_PER_JOB):
            ranks = _next_ranks(ranks, transitions, teleport_rank)
        ranks = checkpointer.advance(ranks)
        total_rank, l1_delta, teleport_rank = ranks.agg(*agg_exprs).first()
        if not l1_delta > tolerance * total_rank:
            return ranks.select("node", (rank / total_rank).alias("rank"))


def _transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition probability of each edge.

    Every node also gets a zero-weight self-loop, which keeps the node in each iteration's output and
    stores ``unlinked``, its teleport probability.
    """
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("total"))
    transition_prob = (damping * F.col("weight") / F.col("total")).alias("share")
    teleport_prob = (
        F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping).alias("unlinked")
    )
    self_loops = (
        nodes.select(F.col("node").alias("origin"))
        .join(out_weights, "origin", "left")
        .select(
            "origin",
            F.col("origin").alias("target"),
            F.lit(0.0).alias("share"),
            teleport_prob,
        )
    )
    transitions = edges.join(out_weights, "origin").select(
        "origin", "target", transition_prob
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def _next_ranks(
    ranks: DataFrame, transitions: DataFrame, teleport_rank: float
) -> DataFrame:
    contributions = transitions.join(
        ranks.select(F.col("node").alias("origin"), "rank"), "origin"
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        (teleport_rank + F.sum(F.col("share") * F.col("rank"))).alias("rank"),
        F.max(F.when(F.col("unlinked").isNotNull(), F.col("rank"))).alias("before"),
        F.max("unlinked").alias("unlinked"),
    )
