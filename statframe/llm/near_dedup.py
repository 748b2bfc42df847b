"""Near-duplicate clustering using LSH banding of DartMinHash signatures.

Two texts are linked if they share a band and the exact generalised Jaccard similarity of their
weighted word shingles meets the threshold. Clusters are the connected components of those links.
Buckets are never capped or expanded into all candidate pairs:

1. Collapse exact duplicates into one node.
2. Compare each node with the most central node in its buckets. Matches form the initial clusters.
   A bucket contained in one cluster needs no further comparisons, regardless of its size.
3. In the remaining buckets, only cross-cluster links can change the result, and their overlap
   comes only from shingles found in multiple clusters. The weight of those shingles gives an upper
   bound on a text's similarity, which prunes texts that only share a passage.
4. Compare the remaining nodes outside each bucket's largest cluster with the rest of the bucket,
   in tiles of bounded size. Each tile returns only the links that merge clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lower,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from statframe.llm.components import connected_components
from statframe.llm.corpus import (
    select_id_and_text,
    apply_dedup_decisions,
    nulls_last_sort_key,
    text_or_empty,
)
from statframe.llm.darts import band_keys, dart_minhash_signatures
from statframe.llm.ordering import materialize_with_row_ids
from statframe.llm.ragged import to_list_array
from statframe.llm.skew import aggregate_by_key
from statframe.llm.tasks import Columns, derive_columns, map_slices
from statframe.llm.tiles import spanning_links
from statframe.llm.words import WeightedSets, shingle_counts
from statframe.operators.joins import join_lookup
from statframe.sources.workspace import checkpoint_to_parquet

# Target shingle weight for each side of a tile, including a fixed overhead per text.
_TILE_WEIGHT = 500_000
_WEIGHT_PER_TEXT = 100
_SIGNING_SLICE_BYTES = 256 << 10
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NearRules:
    """Similarity and LSH settings for near-duplicate detection.

    Shingles are case-insensitive n-grams of ``shingle_words`` whitespace-separated words. A shingle
    that occurs ``c`` times has weight ``c ** repeat_power``: 1 counts every occurrence, and 0 gives
    unweighted Jaccard similarity. A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_size) ** bands``, by default 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    repeat_power: float = 1.0
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and all sizes must be positive"
            )

    def sets(self, texts: pa.Array) -> WeightedSets:
        """Return the weighted shingle set of each text."""
        counts = shingle_counts(texts, self.shingle_words)
        return counts._replace(weights=counts.weights**self.repeat_power)

    def reached_by(self, intersection: Column, union: Column) -> Column:
        """Return whether ``intersection / union`` is at least the threshold, within tolerance."""
        return intersection >= (self.threshold - _ROUNDING) * union


def near_duplicates(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept, text_sha256)`` for every input row.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and is null only if all ids are null.
    Exactly one row with that id is marked ``kept``, even with duplicate ids or rows. Texts are not
    truncated. A text shorter than the shingle size is a single shingle, so null, empty and blank
    texts form one cluster. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(docs).withColumn("digest", unhex(sha2("text", 256)))
    signatures = materialize_with_row_ids(band_buckets(texts, rules), "signatures")
    distinct_texts = signatures.groupBy("digest").agg(
        min_by("serial", nulls_last_sort_key("doc_id", "serial")).alias("node"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("rows"),
    )
    nodes = checkpoint_to_parquet(distinct_texts, "nodes")
    node_signatures = signatures.withColumnRenamed("serial", "node").join(
        nodes, "node", "semi"
    )
    members = checkpoint_to_parquet(_shared_buckets(node_signatures), "members")

    candidates = nodes.join(members, "node", "semi").select("digest", "node")
    candidate_texts = join_lookup(texts.drop("doc_id"), candidates, ["digest"], "inner")
    node_texts = checkpoint_to_parquet(
        candidate_texts.select("node", "text").dropDuplicates(["node"]),
        "bodies",
        "zstd",
    )

    centre_links = _find_duplicate_links(_assign_to_centres(members), node_texts, rules)
    initial_clusters = checkpoint_to_parquet(centre_links.toDF("root", "node"), "stars")
    cross_links = _find_duplicate_links(
        _assign_outside_largest_cluster(members, initial_clusters, node_texts, rules),
        node_texts,
        rules,
    )
    return _assign_clusters(
        signatures,
        _with_roots(nodes, connected_components(initial_clusters.union(cross_links))),
    )


def drop_near_duplicates(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicates`, with all columns unchanged."""
    return apply_dedup_decisions(
        docs, sha2(text_or_empty(), 256), near_duplicates(docs, rules)
    )


def band_buckets(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """Replace ``text`` with its total shingle ``weight`` and LSH ``buckets``, one key per band."""

    def compute_buckets(texts: pa.Array) -> Columns:
        shingle_sets = rules.sets(texts)
        keys = band_keys(
            dart_minhash_signatures(shingle_sets, rules.bands * rules.band_size),
            rules.bands,
        )
        return shingle_sets.totals(), to_list_array(
            rules.bands * np.arange(len(keys) + 1), keys.ravel()
        )

    filled_docs = docs.withColumn("text", text_or_empty())
    schema = "weight double, buckets array<bigint>"
    return derive_columns(
        filled_docs, ["text"], compute_buckets, schema, _SIGNING_SLICE_BYTES
    )


def _shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``(bucket, node, weight, centrality)`` for buckets with more than one node."""
    members = signatures.select("node", "weight", explode("buckets").alias("bucket"))
    bucket_sizes = aggregate_by_key(members, "bucket", count=count("*")).where(
        "count > 1"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return (
        members.join(bucket_sizes, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _assign_to_centres(members: DataFrame) -> DataFrame:
    """Group each node with the most central node in its buckets, which acts as the query node."""
    centres = aggregate_by_key(
        members, "bucket", centre=F.max(struct("centrality", "node"))
    )
    with_centres = members.join(centres, "bucket")
    nodes = with_centres.groupBy("node", "weight").agg(
        F.max("centre")["node"].alias("centre"), collect_list("bucket").alias("buckets")
    )
    group_id = explode(array_distinct(array("node", "centre"))).alias("meeting")
    assignments = nodes.select(
        group_id, "node", col("node").alias("root"), "weight", "buckets"
    )
    return _assign_tiles(assignments.withColumn("asks", expr("node = meeting")))


def _assign_outside_largest_cluster(
    members: DataFrame, roots: DataFrame, node_texts: DataFrame, rules: NearRules
) -> DataFrame:
    """Group buckets by their largest cluster and mark candidates outside it as query nodes."""
    clustered = _with_roots(members.drop("centrality"), roots)
    unresolved = checkpoint_to_parquet(
        _filter_multi_cluster_keys(clustered, "bucket"), "mixed"
    )
    weight = col("weight")
    shared_weight = col("shared")
    with_shared_weights = unresolved.join(
        _shared_weights(unresolved, node_texts, rules), "node"
    )
    candidates = with_shared_weights.where(rules.reached_by(shared_weight, weight))

    unshared_weight = weight - shared_weight
    cluster_stats = candidates.groupBy("bucket", "root").agg(
        count("*").alias("size"),
        F.min(weight).alias("weight"),
        F.min(unshared_weight).alias("private"),
    )
    bucket_stats = aggregate_by_key(
        cluster_stats,
        "bucket",
        meeting=max_by("root", struct("size", "root")),
        least_weight=F.min("weight"),
        least_private=F.min("private"),
    )
    min_union = unshared_weight + greatest(
        "least_weight", shared_weight + col("least_private")
    )
    eligible = candidates.join(bucket_stats, "bucket").where(
        rules.reached_by(shared_weight, min_union)
    )
    assignments = eligible.groupBy("meeting", "node", "root", "weight").agg(
        collect_list("bucket").alias("buckets")
    )
    return _assign_tiles(assignments.withColumn("asks", expr("root <> meeting")))


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Size each group's tile grid, with ``rows`` for query nodes and ``columns`` for all nodes."""
    cost = ceil("weight") + _WEIGHT_PER_TEXT
    grids = aggregate_by_key(
        assignments,
        "meeting",
        rows=ceil(F.sum(when(col("asks"), cost)) / _TILE_WEIGHT),
        columns=ceil(F.sum(cost) / _TILE_WEIGHT),
        several=F.min("root") < F.max("root"),
    )
    active_grids = grids.where("several AND rows > 0").drop("several")
    return checkpoint_to_parquet(assignments.join(active_grids, "meeting"), "seats")


def _find_duplicate_links(
    assignments: DataFrame, node_texts: DataFrame, rules: NearRules
) -> DataFrame:
    """Return the root pairs of matching query (``asks``) and candidate (``answers``) nodes.

    Each text is replicated to the tiles in its grid column and, for query nodes, its grid row.
    """

    def find_tile_links(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        buckets = list(map(set, tile["buckets"].to_pylist()))
        links = spanning_links(
            rules.sets(tile["text"]),
            roots,
            np.flatnonzero(tile["asks"]),
            np.flatnonzero(tile["answers"]),
            rules.threshold - _ROUNDING,
            lambda left, right: not buckets[left].isdisjoint(buckets[right]),
        )
        endpoints = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table(list(roots[endpoints]), ["one", "other"])

    row = "pmod(xxhash64(node), rows)"
    column = "pmod(xxhash64(node), columns)"
    column_tiles = f"sequence({column}, rows * columns - 1, columns)"
    row_tiles = (
        f"if(asks, sequence({row} * columns, ({row} + 1) * columns - 1), array())"
    )
    replicated = join_lookup(node_texts, assignments, ["node"], "inner").withColumn(
        "tile", explode(expr(f"array_union({column_tiles}, {row_tiles})"))
    )
    role_exprs = (
        f"asks AND tile div columns = {row} AS asks",
        f"tile % columns = {column} AS answers",
    )
    tiles = replicated.selectExpr(
        "meeting", "tile", "root", "buckets", "text", *role_exprs
    )
    return tiles.groupBy("meeting", "tile").applyInArrow(
        find_tile_links, "one bigint, other bigint"
    )


def _shared_weights(
    members: DataFrame, node_texts: DataFrame, rules: NearRules
) -> DataFrame:
    """Return ``(node, shared)``: the total weight of a node's shingles found in other clusters."""

    def explode_shingles(node: pa.Array, texts: pa.Array, root: pa.Array) -> Columns:
        shingle_sets = rules.sets(texts)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(shingle_sets.offsets))
        return (
            node.take(row_indices),
            root.take(row_indices),
            shingle_sets.elements.view(np.int64),
            shingle_sets.weights,
        )

    texts = join_lookup(
        node_texts, members.select("node", "root").distinct(), ["node"], "inner"
    )
    shingles = map_slices(
        texts,
        explode_shingles,
        "node bigint, root bigint, shingle bigint, weight double",
    )
    shared_shingles = _filter_multi_cluster_keys(shingles, "shingle")
    return shared_shingles.groupBy("node").agg(F.sum("weight").alias("shared"))


def _filter_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    key_stats = aggregate_by_key(rows, key, several=F.min("root") < F.max("root"))
    return rows.join(key_stats.where("several"), key, "semi")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _assign_clusters(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    representative = min_by("node", nulls_last_sort_key("doc_id", "digest"))
    aggregates = {
        "class_id": F.min("doc_id"),
        "class_size": F.sum("rows"),
        "keeper": representative,
    }
    clusters = aggregate_by_key(nodes, "root", **aggregates)
    clusters_by_digest = nodes.select("digest", "root").join(clusters, "root")
    return rows.join(clusters_by_digest, "digest").select(
        "doc_id",
        "class_id",
        "class_size",
        (col("serial") == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
