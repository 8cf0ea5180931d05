"""The long-run shares of a random walk over weighted edges."""

from pyspark.sql import DataFrame

from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.joins import null_safe_semi_join, look_up
from meterhouse.storage import materialize

# This many steps of the walk form one job, after which the shares are stored and compared.
ITERATIONS_PER_JOB = 8

# The state that all jumps pass through, which spares them an edge for every pair of nodes.
_TELEPORT_NODE = "CAST(NULL AS bigint)"


def _state_expr(node: str, name: str) -> str:
    return f"named_struct('node', {node}) AS {name}"


def _build_transitions(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """The `chance` of each step from state `source` to state `target`."""
    links = aggregate_by(
        edges, ["source", "target"], weight="CAST(sum(weight) AS double)"
    )
    for end in ("source", "target"):
        links = null_safe_semi_join(links, nodes.selectExpr(f"node AS {end}"))
    links = materialize(links.where("weight > 0"), "links")
    outgoing = materialize(
        aggregate_by(links, ["source"], total="sum(weight)"), "outgoing"
    )

    def moves(rows: DataFrame, source: str, target: str, chance: str) -> DataFrame:
        return rows.selectExpr(
            _state_expr(source, "source"),
            _state_expr(target, "target"),
            f"{chance} AS chance",
        )

    links = look_up(links, "source", outgoing, "source", {"total": "total"})
    nodes = look_up(nodes, "node", outgoing, "source", {"total": "total"})
    # A jump lingers half of the time, so that the shares cannot swing back and forth.
    return (
        moves(links, "source", "target", f"{damping}D * weight / total")
        .union(
            moves(
                nodes, "node", _TELEPORT_NODE, f"if(total IS NULL, 1D, 1 - {damping}D)"
            )
        )
        .union(moves(nodes, _TELEPORT_NODE, "node", f"0.5D / {node_count}"))
        .union(
            moves(nodes.sparkSession.range(1), _TELEPORT_NODE, _TELEPORT_NODE, "0.5D")
        )
    )


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """`node` and `score` for distinct `nodes` (node) and `edges` (source, target, weight).

    With probability `damping` the walk follows an edge in proportion to its weight; otherwise,
    and always from a node without edges, it jumps to any node. Edges to unknown nodes are
    ignored. Each step is a join and a sum, until the shares change by at most `tolerance` in all.
    """
    nodes = nodes.selectExpr("CAST(node AS bigint) AS node")
    node_count = nodes.count()
    if not node_count:
        return with_columns(nodes, score="0D")
    steps = broadcast_if_small(
        materialize(_build_transitions(nodes, node_count, edges, damping), "steps")
    )
    shares = nodes.selectExpr(
        _state_expr("node", "source"), f"1D / {node_count} AS share"
    )
    while True:
        walked = shares.select("source", "share")
        for _ in range(ITERATIONS_PER_JOB):
            arrived = walked.join(steps, "source")
            walked = aggregate_by(
                arrived, ["target AS source"], share="sum(share * chance)"
            )
        before = shares.selectExpr("source", "0D AS share", "-share AS change")
        compared = with_columns(walked, change="share").union(before)
        shares = aggregate_by(
            compared, ["source"], share="sum(share)", change="abs(sum(change))"
        )
        shares = materialize(shares, "shares")
        at_nodes = "sum(share) FILTER (WHERE source.node IS NOT NULL)"
        change, total = shares.selectExpr("sum(change)", at_nodes).first()
        if change <= tolerance:
            scores = shares.selectExpr("source.node", f"share / {total}D AS score")
            return scores.where("node IS NOT NULL")
