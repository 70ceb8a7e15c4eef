"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and a
node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import skew_aware_join
from skyledger.session import materialize, row_count

LINKS_PER_CONTRACTION = 1_000_000
_LINKS_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, links_per_shortcut: int = LINKS_PER_CONTRACTION
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted; ``with_component`` fills those in.
    """
    links = materialize(_orient_edges(edges).distinct())
    num_partitions = links.count() // min(links_per_shortcut, _LINKS_PER_TASK) + 1
    links = _contract_locally(links, links_per_shortcut, num_partitions)
    while not _has_converged(links):
        star_links = _small_star(materialize(_large_star(links))).distinct()
        links = _contract_locally(star_links, links_per_shortcut, num_partitions)
    return links


def native_components(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` using only joins and aggregations.

    This takes more iterations but needs no Python worker.
    """
    links = materialize(_orient_edges(edges).distinct())
    num_partitions = row_count(links) // _LINKS_PER_TASK + 1
    while not _has_converged(links.coalesce(num_partitions)):
        large_star_links = materialize(
            _large_star(links.coalesce(num_partitions)).coalesce(num_partitions)
        )
        links = materialize(
            _small_star(large_star_links).coalesce(num_partitions).distinct()
        )
    return links


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``, defaulting to the node itself."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("root").alias(output_col)
    )
    return df.join(roots, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    a, b = (F.col(name) for name in edges.columns)
    return edges.filter(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = (
        links.groupBy("node").agg(F.min("root").alias("lowest")).toDF("root", "lowest")
    )
    joined = skew_aware_join(links, min_roots, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_aware_join(links, min_roots, "node")
        .select(child, "lowest")
        .toDF("node", "root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def _contract_locally(
    links: DataFrame, chunk_size: int, num_partitions: int
) -> DataFrame:
    """Contract each partition's links into equivalent stars, about ``chunk_size`` at a time.

    This saves most iterations, and materializing the result truncates the lineage between them.
    Spark collects a sample per range partition, so their number is capped at ``num_partitions``.
    """

    def contract_partition(batches):
        def build_stars(table):
            endpoints = pa.chunked_array(table["node"].chunks + table["root"].chunks)
            nodes = pc.unique(endpoints).sort()
            a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
                a, b = root[a], root[b]
            children = np.flatnonzero(root != np.arange(len(nodes)))
            columns = [nodes.take(children), nodes.take(root[children])]
            return pa.record_batch(columns, names=["node", "root"])

        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield build_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    partitioned = links.repartitionByRange(num_partitions, "root", "node")
    return materialize(
        partitioned.mapInArrow(contract_partition, links.schema.toNullable())
    )
