"""Connected components by iterative graph contraction.

Each pass partitions the edges evenly and computes local components within each partition. A node
that appears in several partitions connects their local components, and those connections become
the edges of the next, smaller graph. Each local component's root is its node with the lowest hash,
reseeded on every pass, so the graph shrinks geometrically even if it is one long chain, as in
randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020).

High-degree nodes do not cause skew: their edges are split across partitions like any others, and
each partition emits a node only once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from tallywatch.functions.conditions import all_not_null
from tallywatch.operators.joins import lookup
from tallywatch.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000
BYTES_PER_TASK = 24 * 2**20
MAX_PASSES = 100


def find_component_roots(
    links: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    max_passes: int = MAX_PASSES,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Assign each ``node`` a ``root``: an arbitrary member that represents its whole component.

    Args:
        links: an edge list with two columns of the same atomic type. Direction, duplicates and
            rows with a null endpoint are ignored.
        bytes_per_task: approximate bytes of node IDs per task. Task memory is proportional to
            this, regardless of graph size or ID length.

    Raises:
        RuntimeError: if the algorithm does not converge within ``max_passes``.
    """
    links = links.toDF("src", "dst").filter(all_not_null("src", "dst"))
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    links = materialize(links.select(*endpoints).distinct())
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        _estimate_num_partitions(links, edges_per_task, bytes_per_task), parallelism
    )
    levels = []
    for seed in range(max_passes):
        level = materialize(_contract(links, tasks, seed))
        levels.append(level.select("node", "root"))
        links = level.selectExpr("root AS src", "explode(others) AS dst", "node")
        tasks = (
            0
            if tasks == 1
            else _estimate_num_partitions(links, edges_per_task, bytes_per_task)
        )
        if tasks == 0:
            return _propagate_roots(levels)
    raise RuntimeError(f"connected components are unfinished after {max_passes} passes")


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id`` (the minimum node) and ``component_size``."""
    roots = materialize(find_component_roots(links))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(roots, components, ["root"], "inner").drop("root")


def _estimate_num_partitions(
    links: DataFrame, edges_per_task: int, bytes_per_task: int
) -> int:
    """Estimate the partition count needed to meet both per-task limits; 0 if there are no edges."""
    is_variable_width = dict(links.dtypes)["src"] in ("string", "binary")
    edge_bytes = (
        octet_length("src") + octet_length("dst") if is_variable_width else lit(0)
    )
    edge_count, size = links.agg(count("*"), F.sum(edge_bytes)).first()
    return math.ceil(max(edge_count / edges_per_task, (size or 0) / bytes_per_task))


def _contract(links: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Run one contraction pass, returning each node's local roots (at most one per partition).

    ``root`` is the one with the lowest hash, and ``others`` holds the rest.
    """
    node_type = links.schema["src"].dataType.simpleString()
    hash_cols = [
        xxhash64(lit(seed), col_name).alias(f"{col_name}_draw")
        for col_name in ("src", "dst")
    ]
    partitioned = (
        links.repartitionByRange(tasks, *links.columns)
        if tasks > 1
        else links.repartition(1)
    )
    return (
        partitioned.select("src", "dst", *hash_cols)
        .mapInArrow(
            _find_partition_roots, f"node {node_type}, draw bigint, root {node_type}"
        )
        .groupBy("node")
        .agg(sort_array(collect_set(struct("draw", "root")))["root"].alias("roots"))
        .selectExpr(
            "node", "roots[0] AS root", "slice(roots, 2, size(roots)) AS others"
        )
    )


def _propagate_roots(levels: list[DataFrame]) -> DataFrame:
    """Propagate the final roots from the most contracted graph back to the original nodes."""
    roots = levels[-1]
    for level in reversed(levels[:-1]):
        joined = lookup(
            level, roots.withColumnRenamed("root", "final"), {"root": "node"}
        )
        roots = joined.select("node", coalesce("final", "root").alias("root"))
    return roots


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find one partition's local roots. Edge order has no effect, so retries are deterministic."""
    input_batches = list(batches)
    if not input_batches:
        return
    links = pa.Table.from_batches(input_batches)
    endpoints = pa.concat_tables(
        links.select([col_name, f"{col_name}_draw"]).rename_columns(["node", "draw"])
        for col_name in ("src", "dst")
    )
    nodes = endpoints.group_by(["node", "draw"], use_threads=False).aggregate([])
    nodes = nodes.sort_by([("draw", "ascending"), ("node", "ascending")])
    src, dst = np.split(pc.index_in(endpoints["node"], nodes["node"]).to_numpy(), 2)
    roots = nodes.take(compute_component_labels(src, dst, len(nodes)))
    result = pa.table(
        {"node": nodes["node"], "draw": roots["draw"], "root": roots["node"]}
    )
    yield from result.to_batches(max_chunksize=65_536)


def compute_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node index in ``range(size)`` with the minimum index in its component."""
    parent = np.arange(size, dtype=src.dtype)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent
