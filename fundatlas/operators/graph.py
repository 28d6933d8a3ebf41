"""Iterative graph operators: connected components and transitive chain resolution.

For both, the number of iterations is logarithmic in the length of the longest path. Each iteration is
materialized to shared storage, which keeps query plans short and tolerates executor loss.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from fundatlas.operators.skew import lookup
from fundatlas.session import register_pickle_by_value
from fundatlas.workspace import materialize

register_pickle_by_value(__name__)

# Approximate maximum number of edges that a task holds in memory at once.
LINKS_PER_CHUNK = 1_000_000


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Map each node in ``edges`` to the root of its local component, the node with the lowest priority."""
    endpoints = pa.concat_tables(
        edges.select([end, f"{end}_priority"]).rename_columns(["node", "priority"])
        for end in ("first", "second")
    )
    nodes = (
        endpoints.group_by(["priority", "node"], use_threads=False)
        .aggregate([])
        .sort_by("priority")["node"]
    )
    node_indices = pc.index_in(endpoints["node"], nodes).to_numpy()
    roots = label_components(
        node_indices[: len(edges)], node_indices[len(edges) :], len(nodes)
    )
    return pa.table({"node": nodes, "root": nodes.take(roots)})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= LINKS_PER_CHUNK:
            yield from _contract_edges(pa.Table.from_batches(chunk)).to_batches()
            chunk = []
    if chunk:
        yield from _contract_edges(pa.Table.from_batches(chunk)).to_batches()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, identified by a representative node.

    Each task contracts its own edges. When tasks assign different roots to a node, those roots become
    edges in the next, smaller iteration. Roots are chosen by a reseeded hash in every iteration, so long
    paths contract as fast as star graphs.
    """
    node_type = edges.schema[0].dataType.simpleString()
    edges = edges.toDF("first", "second")
    mappings = []
    for iteration in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, first, second, second, first) AS (first, second)"
        )
        # Sort fully so that a retried task splits its edges into the same chunks and produces the same roots.
        node_roots = (
            symmetric_edges.hint("rebalance", "first")
            .selectExpr(
                "*",
                *(
                    f"xxhash64({iteration}, {end}) AS {end}_priority"
                    for end in ("first", "second")
                ),
            )
            .sortWithinPartitions("first_priority", "first", "second")
            .mapInArrow(_contract_partition, f"node {node_type}, root {node_type}")
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
        )
        node_roots = materialize(node_roots, "components")
        mappings.append(node_roots.select("node", "component").distinct())
        edges = node_roots.filter("root <> component").selectExpr(
            "root AS first", "component AS second"
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    components = mappings.pop()
    while mappings:
        merged = lookup(
            mappings.pop(), components.toDF("component", "merged_into"), "component"
        )
        components = materialize(
            merged.selectExpr("node", "nvl(merged_into, component) AS component"),
            "components",
        )
    return components


def resolve_chains(
    edges: DataFrame, scope: Sequence[str], source: str, target: str
) -> DataFrame:
    """Follow edges from ``source`` to ``target`` within each ``scope`` until a terminal node is reached.

    Requires one edge per scope and source. The result has the terminal node as ``target`` and the chain
    length as ``n_hops``; both are null for a chain that enters a cycle. Each iteration doubles the distance
    covered (pointer jumping). If no chain terminates in an iteration, all remaining chains are cyclic.
    """
    keys = [*scope, source]
    next_hop_keys = {**{name: name for name in scope}, target: source}
    unresolved = materialize(edges.select(*keys, target), "chains").selectExpr(
        "*", "1 AS n_hops", "false AS ended"
    )
    resolved = []
    while True:
        all_chains = reduce(DataFrame.union, resolved, unresolved).toDF(
            *keys, "_target", "_hops", "_ended"
        )
        extended = lookup(unresolved, all_chains, next_hop_keys).select(
            *keys,
            coalesce("_target", target).alias(target),
            expr("n_hops + coalesce(_hops, 0) AS n_hops"),
            expr("coalesce(_ended, true) AS ended"),
        )
        extended = materialize(extended, "chains")
        resolved.append(extended.filter("ended"))
        unresolved = extended.filter("NOT ended")
        if unresolved.isEmpty() or resolved[-1].isEmpty():
            break
    cyclic = unresolved.select(*keys, lit(None), lit(None), "ended")
    return reduce(DataFrame.union, [*resolved, cyclic]).drop("ended")
