"""Verify candidate buckets against full shingle sets without enumerating each bucket's pairs.

Buckets with the same leader form a *candidate group*, so every candidate pair shares a group. Only
connectivity matters, so the work is reduced in three steps that all preserve it:

1. Compare each set with its *primary leader* (``home``), the most central of its leaders. This
   resolves a group of near-duplicates of any size with one comparison per member. Sets that match
   the same primary leader form a *cluster* (``clan``); every other set is a singleton cluster.
2. In groups that still contain multiple clusters, prune a set if too few of its cluster's shingles
   occur in any other cluster. This removes documents that only share a passage.
3. Compare the remaining sets by matrix multiplication in *tiles* of two size-bounded blocks. Each
   tile returns a spanning forest of its edges. Blocks are partitions of a *cell*, which holds
   either the matched or the unmatched sets of one primary leader. A set is only sent for comparison
   with cells that it shares a candidate group with.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfcast.llm.storage import Workspace
from shelfcast.llm.tasks import find_runs

# Target shingles per block. A fixed overhead per set also bounds the number of sets in a block.
BLOCK_SHINGLES = 250_000
_SHINGLES_PER_SET = 500
_COLUMN_BATCH_SIZE = 4096


def verify_candidate_edges(
    memberships: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Return edges that preserve the connectivity of all similar pairs in the candidate groups.

    ``memberships`` has ``node`` and ``leader``. ``shingle_sets`` has ``node``, ``shingles``,
    ``home`` (the node's primary leader) and ``is_home`` (whether it is any node's primary leader).
    """
    nodes = workspace.store(
        _compare_with_primary_leader(shingle_sets, min_percent, workspace), "nodes"
    )
    leader_edges = nodes.filter("is_linked").select("node", "home")
    unresolved = workspace.store(
        _filter_multi_cluster_groups(memberships.join(nodes, "node"), workspace),
        "contested",
    )
    candidates = workspace.store(
        _filter_by_shingle_overlap(unresolved, shingle_sets, min_percent, workspace),
        "hopeful",
    )
    tiles = _assign_tiles(
        workspace.store(_find_candidate_cells(candidates, workspace), "meetings"),
        shingle_sets,
        block_shingles,
        workspace,
    )
    tile_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: _build_tile_forest(tile, min_percent), "node long, other long"
    )
    return leader_edges.union(tile_edges)


def _is_similar(overlap, size, other_size, min_percent: int):
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _compare_with_primary_leader(
    shingle_sets: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    primary_leaders = (
        shingle_sets.filter("is_home")
        .select("node", "shingles")
        .toDF("home", "home_shingles")
    )
    has_other_leader = col("node") != col("home")
    intersection = array_intersect("shingles", "home_shingles")
    size, leader_size, overlap = (
        F.size(s).cast("long") for s in ("shingles", "home_shingles", intersection)
    )
    is_linked = _is_similar(overlap, size, leader_size, min_percent)
    cell = 2 * col("home") + col("is_linked").cast("long")
    return (
        workspace.lookup(primary_leaders, "home")
        .join(shingle_sets.filter(has_other_leader))
        .select("node", "home", size.alias("size"), is_linked.alias("is_linked"))
        .union(
            shingle_sets.filter(~has_other_leader).select(
                "node", "home", size, lit(True)
            )
        )
        .withColumn("cell", cell)
        .withColumn("clan", when(col("is_linked"), cell).otherwise(2 * col("node")))
    )


def _filter_multi_cluster_groups(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep the memberships of candidate groups that contain more than one cluster."""
    groups = members.groupBy("leader").agg(
        (F.min("clan") != F.max("clan")).alias("is_mixed")
    )
    multi_cluster_groups = workspace.lookup(
        groups.filter("is_mixed").select("leader"), "leader"
    )
    return multi_cluster_groups.join(
        members.select("leader", "node", "size", "cell", "clan"), "left_semi"
    )


def _filter_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, workspace: Workspace
) -> DataFrame:
    """Prune sets whose cluster shares too few shingles with other clusters.

    A cross-cluster match requires ``min_percent`` of a set's shingles to occur outside its cluster.
    """
    cluster_shingles = (
        workspace.lookup(members.select("node", "clan").distinct(), "node")
        .join(shingle_sets)
        .select("clan", explode("shingles").alias("shingle"))
        .distinct()
    )
    clusters_per_shingle = cluster_shingles.groupBy("shingle").agg(
        count("*").alias("clans"), F.min("clan").alias("clan")
    )
    exclusive_shingles = clusters_per_shingle.filter(col("clans") == 1)
    shared_counts = (
        cluster_shingles.select("clan", lit(1).alias("change"))
        .union(exclusive_shingles.select("clan", lit(-1)))
        .groupBy("clan")
        .agg(F.sum("change").alias("shared"))
    )
    with_shared = workspace.lookup(shared_counts, "clan").join(members)
    return with_shared.filter(100 * col("shared") >= min_percent * col("size")).drop(
        "shared"
    )


def _find_candidate_cells(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each node with every cell (``other``) that it must be compared against.

    A cell qualifies if it has a set from another cluster that shares a group with the node.
    """
    cells = members.groupBy("leader", col("cell").alias("other")).agg(
        F.min("clan").alias("first_clan"), F.max("clan").alias("last_clan")
    )
    return (
        workspace.lookup(cells, "leader")
        .join(members)
        .filter((col("first_clan") != col("clan")) | (col("last_clan") != col("clan")))
        .select("node", "size", "cell", "other")
        .distinct()
    )


def _assign_tiles(
    candidate_cells: DataFrame,
    shingle_sets: DataFrame,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Hash both sides of each cell pair into blocks and replicate each set to its block's tiles."""
    weight = least(col("size") + _SHINGLES_PER_SET, lit(block_shingles))
    block_counts = candidate_cells.groupBy("cell", "other").agg(
        ceil(F.sum(weight) / block_shingles).alias("n")
    )
    cell_pairs = block_counts.join(
        block_counts.toDF("other", "cell", "other_n"), ["cell", "other"]
    )
    block_key = array("cell", pmod(xxhash64("node"), "n"))
    other_key = array("other", "other_block")
    candidate_sets = workspace.lookup(
        candidate_cells.select("node").distinct(), "node"
    ).join(shingle_sets, "left_semi")
    return (
        workspace.lookup(cell_pairs, "cell", "other")
        .join(candidate_cells)
        .join(candidate_sets.select("node", "shingles"), "node")
        .withColumn("other_block", explode(sequence(lit(0), col("other_n") - 1)))
        .select(
            xxhash64(least(block_key, other_key), greatest(block_key, other_key)).alias(
                "tile"
            ),
            (block_key <= other_key).alias("is_left"),
            (block_key >= other_key).alias("is_right"),
            "node",
            "shingles",
        )
    )


def _build_tile_forest(tile: pa.Table, min_percent: int) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    nodes = tile["node"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(
        shingle_sets.flatten().to_numpy(), sizes, left, right
    )
    left_matches, right_matches = np.nonzero(
        _is_similar(overlaps, sizes[left, None], sizes[right], min_percent)
    )
    roots = _find_roots(len(nodes), left[left_matches], right[right_matches])
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "other": nodes[roots[is_child]]})


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrices.

    Only shingles that occur in more than one set need a column.
    """
    order = np.argsort(shingles)
    frequencies = np.unique(shingles[order], return_counts=True)[1]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start, end in find_runs(columns // _COLUMN_BATCH_SIZE):
        batch_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[rows[start:end], batch_columns] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
