"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.operators.evaluation import truncate_lineage, materialize
from coursetally.operators.joins import null_safe_join
from coursetally.session import shuffle_partitions


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    candidates = (
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*candidates).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["node"].alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives_df: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, if it has one."""
    mapping_df = representatives_df.select(
        F.col("node").alias(node_col), F.col("leader").alias("_next")
    )
    joined_df = null_safe_join(df, mapping_df, [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_next", node_col)).drop("_next")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): nodes merge into a pseudo-random neighbour until no edges remain. The graph
    shrinks by a constant factor per iteration, so even a long chain needs only O(log n) iterations.
    Returns `node`, `component` and `component_size`.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        representatives_df = materialize(
            _choose_representatives(edges_df, seed=len(mappings))
        )
        mappings.append(representatives_df)
        edges_df = materialize(
            _relabel_nodes(
                _relabel_nodes(edges_df, "a", representatives_df),
                "b",
                representatives_df,
            )
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    labels_df = mappings.pop()
    for representatives_df in reversed(mappings):
        labels_df = _relabel_nodes(representatives_df, "leader", labels_df)
    components_df = labels_df.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return null_safe_join(labels_df, components_df, ["leader"]).drop("leader")


def _has_out_degree_skew(edges_df: DataFrame) -> bool:
    """Return whether any node's out-degree exceeds the average edge count per shuffle partition."""
    max_degree, n_edges = (
        edges_df.groupBy("source").count().agg(F.max("count"), F.sum("count")).first()
    )
    return (
        max_degree is not None
        and max_degree * shuffle_partitions(edges_df.sparkSession) > n_edges
    )


def _join_source_state(
    transitions_df: DataFrame, state_df: DataFrame, is_skewed: bool
) -> DataFrame:
    """Join each edge to its source node's state, reshuffling the state only to handle skew."""
    sources_df = state_df.withColumnRenamed("node", "source")
    if is_skewed:
        return null_safe_join(transitions_df, sources_df, ["source"])
    return transitions_df.join(sources_df, "source")


def _run_power_iterations(
    scores_df: DataFrame, transitions_df: DataFrame, n_steps: int, is_skewed: bool
) -> DataFrame:
    """Run `n_steps` power iterations without a global aggregation between them.

    `walked` is the probability mass that only followed edges. `jumped` is the unnormalized
    distribution of the mass that teleported at least once; the caller scales it so the total is 1.
    """
    restarts_df = scores_df.select(
        "node", "score", F.lit(0.0).alias("walked"), F.lit(1.0).alias("jumped")
    )
    state_df = scores_df.select(
        "node", F.col("score").alias("walked"), F.lit(0.0).alias("jumped")
    )
    contribution_cols = [
        F.col("target").alias("node"),
        F.lit(0.0).alias("score"),
        *((F.col(name) * F.col("chance")).alias(name) for name in ("walked", "jumped")),
    ]
    agg_exprs = [F.sum(name).alias(name) for name in ("score", "walked", "jumped")]
    for _ in range(n_steps):
        contributions_df = _join_source_state(
            transitions_df, state_df, is_skewed
        ).select(contribution_cols)
        state_df = contributions_df.union(restarts_df).groupBy("node").agg(*agg_exprs)
    return state_df


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    steps_per_checkpoint: int = 8,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`.

    With probability `damping`, the random walk follows an edge (`source`, `target`) in proportion
    to its `weight`. Otherwise, and always from a dangling node, it teleports to a random node.
    Iterates until the L1 error of the scores is guaranteed to be within `tolerance`.
    """
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = (damping * F.col("weight") / F.col("leaving")).alias("chance")
    transitions_df = truncate_lineage(
        null_safe_join(edges_df, out_weights_df, ["source"]).select(
            "source", "target", probability
        )
    )
    scores_df = nodes_df.select(
        "node", F.lit(1.0 / max(nodes_df.count(), 1)).alias("score")
    )

    is_skewed = _has_out_degree_skew(edges_df)
    contraction = damping**steps_per_checkpoint
    error_bound = 2.0
    while error_bound > tolerance:
        state_df = truncate_lineage(
            _run_power_iterations(
                scores_df, transitions_df, steps_per_checkpoint, is_skewed
            )
        )
        (scale,) = state_df.agg((1 - F.sum("walked")) / F.sum("jumped")).first()
        new_score = F.col("walked") + F.col("jumped") * F.lit(scale)
        (l1_delta,) = state_df.agg(F.sum(F.abs(new_score - F.col("score")))).first()
        scores_df = state_df.select("node", new_score.alias("score"))
        error_bound = contraction * min(
            error_bound, (l1_delta or 0.0) / (1 - contraction)
        )
    return scores_df
