"""Graph algorithms for references between rows or tables, supporting chains of any length.

All of them use pointer jumping, so the number of passes is logarithmic in the longest chain.
Each pass is materialized to shared storage and frees the previous one, and every join handles skew
from heavily referenced nodes. Passes are stored uncompressed: their size determines what is
broadcast and how many tasks read them, and repeated names would compress to almost nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.operators.skew import fits_broadcast, skew_safe_join
from ferryline.sources.scratch import estimate_size_bytes, iterate_while, materialize

# Jumps against a broadcast table need no shuffle, so a pass makes several.
_MAX_BROADCAST_JUMPS = 7
# A single task runs all of those jumps, so their lookup tables share this memory budget.
_JUMP_BUDGET_BYTES = 16 << 20
_INFINITE_LENGTH = 2**62


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow each node's parents to a root.

    ``edges`` has one row per ``node`` with its ``parent`` (null for a root) and the ``length`` of
    that edge. Returns ``node``, ``root`` and ``depth``, the total path length. Nodes whose parents
    lead into a cycle or to an unknown node are excluded.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        pointers = state.drop("is_news").toDF("reached", "onward", "further", "ends")
        active = state.filter("NOT arrived")
        for _ in range(_jumps_per_pass(pointers)):
            active = skew_safe_join(
                active, pointers, ["reached"], ["node"], "inner"
            ).selectExpr(
                "node",
                "onward AS reached",
                "depth + further AS depth",
                "ends AS arrived",
            )
        finished = state.filter("arrived").withColumn("is_news", F.lit(False))
        return finished.union(active.withColumn("is_news", F.col("arrived")))

    initial = edges.selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        "bigint(IF(parent IS NULL, 0, length)) AS depth",
        "parent IS NULL AS arrived",
        "parent IS NULL AS is_news",
    )
    # If no new node reaches a root in a pass, none of the remaining nodes ever will.
    resolved = iterate_while(
        initial, jump_pointers, "NOT arrived", "is_news", plain=True
    ).filter("arrived")
    return resolved.selectExpr("node", "reached AS root", "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on an edge (``node``, ``parent``) with the smallest node in its component.

    Each pass contracts every node into its smallest neighbour, which at least halves the node
    count every two passes. The result column is ``component``.
    """

    def contract_graph(graph: DataFrame) -> DataFrame:
        active_edges = graph.filter("is_open").drop("is_open")
        neighbours = graph.drop("is_open").union(active_edges.select("parent", "node"))
        min_neighbours = neighbours.groupBy("node").agg(F.min("parent").alias("parent"))
        roots = find_roots(
            min_neighbours.selectExpr(
                "node", "IF(parent < node, parent, NULL) AS parent", "1 AS length"
            )
        ).drop("depth")
        contracted = _replace_with_roots(
            _replace_with_roots(active_edges, "node", roots), "parent", roots
        )
        remaining_edges = (
            contracted.filter("node <> parent")
            .distinct()
            .withColumn("is_open", F.lit(True))
        )
        return remaining_edges.union(roots.withColumn("is_open", F.lit(False)))

    # Rows where is_open is false map each node to the node it was merged into.
    initial = edges.select("node", "parent", F.lit(True).alias("is_open"))
    converged = iterate_while(initial, contract_graph, "is_open", plain=True)
    return converged.selectExpr("node", "parent AS component")


def longest_paths(edges: DataFrame) -> DataFrame:
    """Compute each node's longest path to a root, given distinct (``node``, ``parent``) edges.

    ``depth`` is null for a node that is on a cycle or reaches one. Single-parent chains are contracted
    first, so that only the *junctions*, the nodes with several parents or none, need solving.
    """
    endpoints = edges.select("node", "parent").union(
        edges.select("parent", F.lit(None))
    )
    only_parent = F.expr("IF(count(parent) = 1, max(parent), NULL) AS parent")
    chains = find_roots(
        endpoints.groupBy("node").agg(only_parent, F.lit(1).alias("length"))
    )

    junctions = chains.filter("depth = 0").select("node")
    junction_edges = skew_safe_join(edges, junctions, ["node"], ["parent"], "left_semi")
    contracted = skew_safe_join(
        junction_edges, chains.toDF("parent", "root", "depth"), ["parent"], ["node"]
    )
    # A chain without a root leads into a cycle, so model it as a self-loop.
    depths = _find_longest_walks(
        contracted.selectExpr(
            "node", "coalesce(root, node) AS parent", "zeroifnull(depth) + 1 AS length"
        ).union(junctions.select("node", F.lit(None), F.lit(0)))
    )
    resolved = skew_safe_join(
        chains, depths.toDF("root", "above"), ["root"], ["node"], "inner"
    )
    return (
        resolved.selectExpr(
            "node", f"nullif(above, {_INFINITE_LENGTH}) + depth AS depth"
        )
        .union(endpoints.select("node", F.lit(None)))
        .groupBy("node")
        .agg(F.max("depth").alias("depth"))
    )


def _jumps_per_pass(pointers: DataFrame) -> int:
    """Return the jumps per pass: fewer for larger pointer tables, and one if a shuffle is needed."""
    if not fits_broadcast(pointers):
        return 1
    return min(
        max(_JUMP_BUDGET_BYTES // (1 + estimate_size_bytes(pointers)), 1),
        _MAX_BROADCAST_JUMPS,
    )


def _find_longest_walks(edges: DataFrame) -> DataFrame:
    """Compute the maximum total ``length`` from each ``node``; a null ``parent`` ends a walk.

    Uses policy iteration: every node follows one edge, the resulting walks are measured by pointer
    jumping, and a node switches if another edge gives a greater depth. Depths never decrease, and
    are maximal once no node switches.
    """
    edges = materialize(edges, plain=True)

    def improve_policy(policy: DataFrame) -> DataFrame:
        depths = find_roots(policy).selectExpr("node AS parent", "depth")
        policy_edges = policy.select(*edges.columns, F.lit(True).alias("is_chosen"))
        candidates = skew_safe_join(
            policy_edges.union(edges.withColumn("is_chosen", F.lit(False))),
            depths,
            ["parent"],
            ["node"],
        ).withColumn(
            "depth",
            F.expr(
                f"IF(parent IS NULL, 0, ifnull(depth + length, {_INFINITE_LENGTH}))"
            ),
        )
        best_edge = F.max(F.struct("depth", "is_chosen", "parent", "length")).alias(
            "best"
        )
        return candidates.groupBy("node").agg(best_edge).select("node", "best.*")

    longest_edge = F.max(F.struct("length", "parent")).alias("best")
    initial = (
        edges.groupBy("node")
        .agg(longest_edge)
        .selectExpr("node", "0L AS depth", "best.parent IS NULL AS is_chosen", "best.*")
    )
    converged = iterate_while(initial, improve_policy, "NOT is_chosen", plain=True)
    return converged.select("node", "depth")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with the roots they were merged into."""
    joined = skew_safe_join(
        df, roots.toDF(column, "root"), [column], df.columns, "inner"
    )
    return joined.withColumn(column, F.col("root")).select(*df.columns)
