"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

A single scan computes a sketch for every text. Documents with identical shingle sets collapse into
one *node*, so exact duplicates add no further cost. Nodes that share an LSH table key become
candidates, and only their texts are reread to verify edges against the full shingle sets. Duplicate
clusters are the connected components of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
)

from shelfcast.llm.columns import select_id_and_text, row_key, unit_hash
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import Banding, with_shingles, with_sketches, with_table_keys
from shelfcast.llm.storage import Workspace, scratch
from shelfcast.llm.verification import BLOCK_SHINGLES, verify_candidate_edges
from shelfcast.runtime import checkpoint


def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    banding: Banding | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` per input row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. ``component_id`` is the smallest id in the connected component, and the
    document with that id is kept. Edges have no false positives. By default the false negative
    rate is 1 in 20,000 at the threshold and far lower for more similar pairs. Bucket and cluster
    sizes are not capped.

    A text that is null or has no words has no shingles and is never clustered. Long texts are not
    truncated. Duplicate rows each get the same result. A null id is kept only if its component has
    no other id. Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The similarity is a percentage above 0.")
    banding = banding or Banding.reaching(min_percent / 100)
    texts = select_id_and_text(docs).select(row_key(), "text")
    with scratch(docs.sparkSession) as workspace:
        sketched = with_sketches(texts, shingle_words, banding)
        sketches = workspace.store(
            sketched.withColumn("doc_id", col("row_key")[0]), "sketches"
        )
        nodes = workspace.store(_build_distinct_set_nodes(sketches), "distinct-sets")
        memberships = workspace.store(
            _find_bucket_members(nodes, workspace), "memberships"
        )
        candidates = _get_candidates(texts, nodes, memberships, workspace)
        shingle_sets = workspace.store(with_shingles(candidates, shingle_words), "sets")
        edges = verify_candidate_edges(
            memberships, shingle_sets, min_percent, block_shingles, workspace
        )
        components = _assign_component_ids(
            nodes, connected_components(edges, workspace), workspace
        )

        component_id = coalesce("component_id", "doc_id")
        return checkpoint(
            workspace.lookup(components, "digest")
            .join(sketches.drop("halves"), "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "row_key",
            )
        )


def _build_distinct_set_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id and a representative row to each distinct, non-empty shingle set."""
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("row_key").alias("row_key"),
            first("halves").alias("halves"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_bucket_members(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` that shares an LSH bucket, with the ``leader`` of each such bucket.

    A half key unique to one node cannot be part of a shared table key, so those are dropped before
    keys are built. A node whose half keys are widely shared is close to the center of its cluster,
    and each bucket's most central node is its leader. The hundreds of buckets that contain a close
    duplicate therefore have few distinct leaders.
    """
    tie_breaker = unit_hash("digest").alias("lot")
    half_keys = nodes.select("node", tie_breaker, explode("halves").alias("half"))
    shared_half_keys = workspace.lookup(
        half_keys.groupBy("half").count().filter(col("count") > 1), "half"
    )
    colliding_nodes = (
        shared_half_keys.join(half_keys)
        .groupBy("node")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            (F.sum("count") + F.max("lot")).alias("centrality"),
        )
        .filter(size("halves") > 1)
    )
    keyed_nodes = with_table_keys(workspace.store(colliding_nodes, "sociable"))
    buckets = (
        keyed_nodes.groupBy("key")
        .agg(
            count("*").alias("members"),
            max_by("node", "centrality").alias("leader"),
            F.max("centrality").alias("leader_centrality"),
        )
        .filter(col("members") > 1)
        .drop("members")
    )
    return (
        workspace.lookup(buckets, "key")
        .join(keyed_nodes.select("key", "node"))
        .drop("key")
        .distinct()
    )


def _get_candidates(
    texts: DataFrame, nodes: DataFrame, memberships: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``text`` of each candidate node, with its most central leader as ``home``."""
    node_leaders = memberships.groupBy("node").agg(
        max_by("leader", "leader_centrality").alias("home")
    )
    primary_leaders = node_leaders.select(
        col("home").alias("node"), lit(True).alias("is_home")
    ).distinct()
    candidates = node_leaders.join(primary_leaders, "node", "left").join(
        nodes.select("node", "row_key"), "node"
    )
    # Allow this join the full broadcast limit, because exceeding it shuffles every text.
    candidate_lookup = workspace.lookup(candidates, "row_key", share=1.0)
    return candidate_lookup.join(texts).drop("row_key").dropDuplicates(["node"])


def _assign_component_ids(
    nodes: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map the ``digest`` of each shingle set with duplicates or edges to its ``component_id``."""
    clustered_nodes = (
        nodes.join(roots, "node", "left")
        .filter((col("copies") > 1) | isnotnull("root"))
        .select("digest", "first_id", coalesce("root", "node").alias("root"))
    )
    component_ids = clustered_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        workspace.lookup(component_ids, "root")
        .join(clustered_nodes)
        .select("digest", "component_id")
    )
