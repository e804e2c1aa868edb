"""Tests for the distributed graph algorithms on long chains, hubs and cycles."""

import random

import pytest

from ferryline.operators.graphs import connected_components, find_roots, longest_paths
from ferryline.operators.rows import create_report_df
from ferryline.session import temporary_conf
from ferryline.sources.scratch import materialize
from tests.support.plans import PlanRecorder, capture_job_ids
from tests.support.rows import assert_same_rows

EDGE_SCHEMA = "node bigint, parent bigint"


def build_chain_hub_cycle_graph(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 600)}}
    parents |= dict.fromkeys(range(600, 900), 300)
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -4, -6: 12345}
    edges_df = create_report_df(
        spark, [(*edge, 1) for edge in parents.items()], f"{EDGE_SCHEMA}, length int"
    )
    return edges_df, [(node, 0, node if node < 600 else 301) for node in range(900)]


def test_find_roots(spark):
    edges_df, expected = build_chain_hub_cycle_graph(spark)
    assert_same_rows(find_roots(edges_df), expected)


def test_find_roots_without_broadcast_joins(spark, no_broadcast):
    edges_df, expected = build_chain_hub_cycle_graph(spark)
    assert_same_rows(find_roots(edges_df), expected)


def test_connected_components_on_long_paths_with_random_node_order(spark):
    nodes = random.Random(3).sample(range(400), 400)
    paths = nodes[:250], nodes[250:398], nodes[398:]
    edges_df = create_report_df(
        spark, [edge for path in paths for edge in zip(path, path[1:])], EDGE_SCHEMA
    )
    expected = [(node, min(path)) for path in paths for node in path]
    assert_same_rows(connected_components(edges_df), expected)


def test_longest_paths_ignores_transitive_edges_and_returns_null_for_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(120), 120)
    edges = set(zip(chain[1:], chain))
    edges |= {(chain[i], rng.choice(chain[:i])) for i in rng.sample(range(1, 120), 25)}
    edges |= {(-1, -2), (-2, -1), (-2, chain[5]), (-3, -1), (-3, chain[-1])}
    expected = [
        *zip(chain, range(120), strict=True),
        (-1, None),
        (-2, None),
        (-3, None),
    ]
    assert_same_rows(
        longest_paths(create_report_df(spark, list(edges), EDGE_SCHEMA)), expected
    )


def test_job_count_is_bounded_for_long_chain_with_transitive_edges_and_cycle(spark):
    rng = random.Random(5)
    chain = rng.sample(range(20_000), 20_000)
    edges = set(zip(chain[1:], chain))
    edges |= {
        (chain[i], rng.choice(chain[:i])) for i in rng.sample(range(1, 20_000), 100)
    }
    edges |= {(-1, -2), (-2, -3), (-3, -1), (-3, chain[-1])}
    with capture_job_ids(spark) as job_ids:
        depths = longest_paths(
            materialize(create_report_df(spark, list(edges), EDGE_SCHEMA))
        ).collect()
    assert dict(depths) == dict(zip(chain, range(20_000))) | dict.fromkeys([-1, -2, -3])
    assert len(job_ids) < 180


def test_large_graph_with_repeated_names_is_not_broadcast(spark):
    node_expr = (
        "named_struct('schema_id', id DIV 2, 'name', repeat('T', 200) || (id % 2 + {}))"
    )
    edges_df = spark.range(4000).selectExpr(
        f"{node_expr.format(1)} node", f"{node_expr.format(0)} parent"
    )
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        recorder = PlanRecorder(spark)
        depths = longest_paths(edges_df).selectExpr("node.schema_id", "depth").collect()
    assert_same_rows(
        depths, [(schema_id, depth) for schema_id in range(2000) for depth in range(3)]
    )
    assert "BroadcastHashJoin Inner" not in recorder.plans()


@pytest.mark.parametrize("nodes, jumps", [(1000, 7), (200_000, 3), (400_000, 1)])
def test_pointer_jumps_per_task_decrease_with_broadcast_size(spark, nodes, jumps):
    parent_expr = "IF(id % 10 = 0, NULL, id - 1) AS parent"
    recorder = PlanRecorder(spark)
    roots_df = find_roots(
        spark.range(nodes).selectExpr("id AS node", parent_expr, "1 AS length")
    )
    correct_df = roots_df.filter("depth = node % 10 AND root = node - depth").distinct()
    assert roots_df.count() == correct_df.count() == nodes
    plans = recorder.plans().split("== Physical Plan ==")
    assert max(plan.count("* BroadcastHashJoin") for plan in plans) == jumps
