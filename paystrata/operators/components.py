"""Connected components by iterative graph contraction.

In each iteration every node points to the lowest-hash node that it is known to be connected to, and
nodes with the same target are merged. Using direct neighbours alone removes a constant fraction of
the nodes regardless of graph topology, so even a chain takes a logarithmic number of iterations,
each on a smaller graph (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each task also finds the components of its local edges, which saves most
iterations. No step collects a node's neighbours or a component's members.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from paystrata.operators.lookup import Lookup
from paystrata.workspace import materialize, materialize_as_parquet

# A task holds this many Arrow batches at a time: a million edges with Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, **aggs: Column
) -> DataFrame:
    """Compute the given aggregates per connected component and add them to each of its nodes.

    ``nodes`` has one row per non-null ``node``; ``edges`` has the endpoints ``a`` and ``b``.
    """
    members = materialize(
        nodes.join(component_labels(edges), "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    components = members.groupBy("label").agg(
        *[c.alias(name) for name, c in aggs.items()]
    )
    return Lookup(components, ["label"]).attach(members, spread_by="node").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return one row per non-isolated ``node``, with a ``label`` unique to its component."""
    edges = _deduplicate_edges(edges)
    mappings: list[Lookup] = []
    while not edges.isEmpty():
        mapping = _merge_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", "b", mapping), "b", "a", mapping)
        )
    if not mappings:
        return edges.toDF("node", "label")

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        labels = _compose_labels(prev_mapping, labels)
    return labels.table


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_as_parquet(
        edges.where(col("a") != col("b")).select(*endpoints).distinct(), "edges"
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> Lookup:
    """Label each node with its grandparent, using one round of pointer jumping."""
    min_rank_label = F.min(struct("rank", "label"))["label"].alias("label")
    parents = Lookup(
        _local_component_labels(edges, seed).groupBy("node").agg(min_rank_label),
        ["node"],
    )
    return _compose_labels(parents, parents)


def _local_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return the lowest-``rank`` ``label`` reachable from each ``node`` in each chunk of edges."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            edge_table = pa.Table.from_batches(chunk)
            endpoints = [
                pa.table({"label": edge_table[end], "rank": edge_table[f"{end}_rank"]})
                for end in "ab"
            ]
            nodes = (
                pa.concat_tables(endpoints)
                .group_by(["label", "rank"])
                .aggregate([])
                .sort_by("rank")
            )
            a, b = (
                pc.index_in(edge_table[end], nodes["label"]).to_numpy() for end in "ab"
            )
            parent = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                a, b = parent[a], parent[b]
            yield from nodes.take(parent).append_column(
                "node", nodes["label"]
            ).to_batches()

    ranked = edges.withColumns(
        {f"{end}_rank": xxhash64(lit(seed), end) for end in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(
        label_chunks, f"label {node_type}, rank bigint, node {node_type}"
    )


def _compose_labels(first: Lookup, second: Lookup) -> Lookup:
    """Compose two label mappings, applying ``first`` and then ``second``."""
    composed = _relabel(
        first.table.toDF("origin", "target"), "target", "origin", second
    )
    return Lookup(composed.toDF("node", "label"), ["node"])


def _relabel(
    pairs: DataFrame, relabel_col: str, other_col: str, labels: Lookup
) -> DataFrame:
    """Return (``other_col``, ``relabel_col``), replacing the latter with its label, if any."""
    labelled = labels.attach(
        pairs.withColumnRenamed(relabel_col, "node"), spread_by=other_col
    )
    return labelled.select(other_col, coalesce("label", "node").alias(relabel_col))
