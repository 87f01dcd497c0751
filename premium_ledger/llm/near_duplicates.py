"""Near-duplicate document detection using DartMinHash LSH banding and exact verification.

Two texts are linked if they share an LSH bucket and the weighted Jaccard similarity of their shingle
counts meets the threshold. A duplicate class is a connected component of linked texts. Buckets are never
capped or expanded into all pairs:

1. Identical texts are deduplicated into one node.
2. Each node is compared with the most central node it shares a bucket with. This resolves most of a
   large group of near-duplicates in linear time.
3. Buckets that still contain several groups are merged into regions, keyed by their largest group. Each
   region is split into blocks of bounded size, and each task compares one pair of blocks. The largest
   group is not compared with itself, and a task emits fewer links than it has texts.
4. Connected components are computed over the links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.functions.columns import alias_columns
from premium_ledger.llm.arrays import ROW_BYTES, blocks, lengths_to_offsets
from premium_ledger.llm.darts import (
    compute_band_keys,
    count_shingles,
    compute_signatures,
)
from premium_ledger.llm.frames import (
    select_id_and_text,
    checkpoint_and_free_shuffles,
    spread,
    sanitize_text,
)
from premium_ledger.llm.overlaps import pairwise_similarities, spanning_forest_links
from premium_ledger.operators.components import connected_components, with_component
from premium_ledger.operators.keyed import first_per_key, lookup

# With at least this many blocks, counting a region's shingles is cheaper than comparing all block pairs.
LARGE_REGION_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The defaults miss a pair exactly at the threshold with probability 6e-5."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 6
    block_bytes: int = 2 << 20


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate expression that checks whether a group has more than one distinct value."""
    return F.min(column) < F.max(column)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``cost`` (bytes used in a block) and LSH ``buckets``."""
    signature_size = config.bands * config.band_width

    @F.arrow_udf("array<long>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        shingle_batches = (
            count_shingles(encoded.dictionary[block], config.shingle_words)
            for block in blocks(encoded.dictionary)
        )
        keys = np.concatenate(
            [
                compute_band_keys(
                    compute_signatures(sets, signature_size), config.bands
                )
                for sets in shingle_batches
            ]
        )
        offsets = np.arange(len(texts) + 1) * config.bands
        return pa.ListArray.from_arrays(offsets, keys[encoded.indices].ravel())

    size_bytes = F.octet_length("text").cast("long") + ROW_BYTES
    return select_id_and_text(docs).select(
        "doc_id",
        _text_digest(),
        *alias_columns(cost=size_bytes, buckets=compute_buckets("text"))
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate by digest, giving each distinct text a ``node`` id and its lowest ``doc_id``."""
    return checkpoint_and_free_shuffles(
        sketches.groupBy("digest")
        .agg(
            *alias_columns(
                doc_id=F.min("doc_id"), cost=F.first("cost"), buckets=F.first("buckets")
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``crowd`` (the bucket size) for buckets with more than one node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return checkpoint_and_free_shuffles(
        lookup(members, bucket_sizes.hint("shuffle_hash"), "bucket", "inner")
    )


def _find_anchors(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each ``node`` in a multi-group bucket with the bucket's ``anchor``: its max (``strength``, ``group``)."""
    members_with_group = members.select("bucket", "node").join(groups, "node")
    top_group = F.max(F.struct("strength", "group"))
    anchors = members_with_group.groupBy("bucket").agg(
        *alias_columns(anchor=top_group, is_open=_has_multiple_values("group"))
    )
    return lookup(members, anchors.filter("is_open"), "bucket", "inner").select(
        "node", "anchor"
    )


def _build_star_regions(members: DataFrame) -> DataFrame:
    """Return ``region`` and ``node``, grouping each node with the most central node in its buckets.

    The central node's id is used as the region id.
    """
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("strength"))
    anchors = _find_anchors(members, centrality.withColumn("group", F.col("node")))
    assignments = anchors.groupBy("node").agg(F.max("anchor")["group"].alias("region"))
    star_edges = assignments.filter(F.col("node") != F.col("region"))
    return star_edges.select(
        "region", F.explode(F.array("node", "region")).alias("node")
    ).distinct()


def _build_cross_group_regions(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``region`` and ``node`` such that nodes of different groups that share a bucket share a region."""
    group_sizes = groups.groupBy("group").agg(F.count("*").alias("strength"))
    anchors = _find_anchors(
        members, lookup(groups.select("node", "group"), group_sizes, "group")
    )
    return anchors.select(F.col("anchor.group").alias("region"), "node").distinct()


def _with_block_counts(regions: DataFrame) -> DataFrame:
    """Add the number of blocks needed for each region's anchor group and for its other groups.

    ``mixed`` flags regions with more than one other group. Regions with no other group are dropped.
    """
    is_anchor_group = F.col("group") == F.col("region")
    other_group = F.when(~is_anchor_group, F.col("group"))
    block_counts = regions.groupBy("region").agg(
        F.ceil(F.sum(F.when(is_anchor_group, F.col("fill")).otherwise(0))).alias(
            "own_blocks"
        ),
        F.ceil(F.sum(F.when(is_anchor_group, 0).otherwise(F.col("fill")))).alias(
            "other_blocks"
        ),
        _has_multiple_values(other_group).alias("mixed"),
    )
    region_nodes = regions.select("region", "node", "group", "fill")
    return lookup(
        region_nodes, block_counts.filter(F.col("other_blocks") > 0), "region", "inner"
    )


def _prune_unmatchable_nodes(
    regions: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop nodes that cannot meet the threshold with any node of another group in their region.

    The fraction of a text's shingles that also occur in other groups is an upper bound on its similarity.
    The bound takes linear time to compute and prunes large sets of texts that only share one passage.
    """

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        strip_batches = (
            count_shingles(texts[block], config.shingle_words).strips()
            for block in blocks(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(strips.owner)),
                    strips.element.view(np.int64),
                )
                for strips in strip_batches
            ]
        )

    node_shingles = regions.join(texts, "node").withColumn(
        "shingle", F.explode(extract_shingles("text"))
    )
    region_shingles = node_shingles.groupBy("region", "shingle").agg(
        _has_multiple_values("group").alias("is_shared")
    )
    return (
        lookup(
            node_shingles, region_shingles.filter("is_shared"), ["region", "shingle"]
        )
        .groupBy("region", "node")
        .agg((F.count("is_shared") / F.count("*")).alias("best_possible"))
        .filter(F.col("best_possible") >= config.threshold)
        .join(regions, ["region", "node"])
    )


def _link_within_regions(
    regions: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return links between groups that preserve the connectivity of the similar texts in each region.

    Blocks of a region's anchor group have negative ids and are compared only with blocks of the other
    groups. Those blocks are also compared with each other if the region is ``mixed``.
    """

    def compare_blocks(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        group = tile["group"].to_numpy()
        is_left, is_right = (
            block == tile[side][0].as_py() for side in ("left", "right")
        )
        shingle_sets = count_shingles(
            tile["text"].combine_chunks(), config.shingle_words
        )
        is_link = (
            pairwise_similarities(shingle_sets, is_left, is_right) >= config.threshold
        )
        return pa.table(
            list(spanning_forest_links(is_link, group[is_left], group[is_right])),
            ["node", "leader"],
        )

    is_anchor_group = F.col("group") == F.col("region")
    anchor_blocks = F.col("own_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    first_partner = F.when(is_anchor_group, 0).otherwise(-anchor_blocks)
    last_partner = F.when(is_anchor_group | F.col("mixed"), other_blocks - 1).otherwise(
        -1
    )
    tile_keys = ["region", "left", "right"]
    tiles = (
        texts.join(regions.hint("shuffle_hash"), "node")
        .withColumn(
            "block",
            F.when(is_anchor_group, -1 - F.pmod(node_hash, anchor_blocks)).otherwise(
                F.pmod(node_hash, other_blocks)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(first_partner, last_partner)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .select(*tile_keys, "block", "group", "text")
    )
    return checkpoint_and_free_shuffles(
        spread(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_blocks, "node long, leader long")
    )


def _link_to_centres(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return ``node`` and ``leader`` for each node that is similar to the most central node in its buckets."""
    star_regions = checkpoint_and_free_shuffles(
        _build_star_regions(members)
        .join(candidates, "node")
        .withColumn("group", F.col("node"))
    )
    return _link_within_regions(
        _with_block_counts(star_regions).withColumn("mixed", F.lit(False)),
        texts,
        config,
    )


def _link_across_groups(
    members: DataFrame, groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return links connecting all similar texts that share a bucket but belong to different groups."""
    regions = checkpoint_and_free_shuffles(
        _with_block_counts(
            checkpoint_and_free_shuffles(
                _build_cross_group_regions(members, groups).join(groups, "node")
            )
        )
    )
    is_large_region = F.col("other_blocks") >= LARGE_REGION_BLOCKS
    if not regions.filter(is_large_region).isEmpty():
        pruned_regions = checkpoint_and_free_shuffles(
            _prune_unmatchable_nodes(regions.filter(is_large_region), texts, config)
        )
        regions = regions.filter(~is_large_region).unionByName(
            _with_block_counts(pruned_regions)
        )
    return _link_within_regions(regions, texts, config)


def _cluster_distinct_texts(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``digest``, lowest ``doc_id`` and connected ``component`` of each distinct text."""
    members = _find_shared_buckets(nodes)
    block_fraction = F.least(F.col("cost") / config.block_bytes, F.lit(1.0))
    candidates = checkpoint_and_free_shuffles(
        nodes.join(members, "node", "left_semi").select(
            "node", "digest", block_fraction.alias("fill")
        )
    )
    texts = checkpoint_and_free_shuffles(
        docs.select(_text_digest(), sanitize_text().alias("text"))
        .join(candidates.hint("shuffle_hash"), "digest")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    centre_links = _link_to_centres(members, candidates, texts, config)
    groups = candidates.join(centre_links, "node", "left").withColumn(
        "group", F.coalesce("leader", "node")
    )
    links = centre_links.unionByName(
        _link_across_groups(members, groups, texts, config)
    )
    return with_component(
        nodes.select("node", "digest", "doc_id"), "node", connected_components(links)
    )


def assign_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every row, where ``class_id`` is the class's lowest ``doc_id``.

    Texts are split on whitespace and compared in lower case. A text shorter than one shingle is treated as
    a single shingle, so null, empty and blank texts form one class. Long texts are not truncated. Duplicate
    rows are preserved, a class with only null ids has a null ``class_id``, other columns are ignored, and
    empty input produces empty output.
    """
    sketches = checkpoint_and_free_shuffles(_compute_sketches(docs, config))
    classes = checkpoint_and_free_shuffles(
        _cluster_distinct_texts(docs, _build_nodes(sketches), config)
    )
    class_ids = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    digest_to_class = lookup(classes, class_ids, "component").select(
        "digest", "class_id"
    )
    return (
        sketches.select("doc_id", "digest")
        .join(digest_to_class, "digest")
        .select("doc_id", "class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per duplicate class, with the lowest ``doc_id``; see ``assign_duplicate_classes``."""
    sort_key = F.struct(F.isnull("doc_id"), F.col("doc_id").cast("long")).alias("order")
    classes = _cluster_distinct_texts(
        docs, _build_nodes(_compute_sketches(docs, config)), config
    )
    class_members = classes.select("component", "digest", sort_key)
    representatives = checkpoint_and_free_shuffles(
        first_per_key(class_members, "component", ["order", "digest"])
    )
    distinct_docs = first_per_key(
        docs.select(_text_digest(), sort_key, F.struct("*").alias("row")),
        "digest",
        "order",
    )
    return distinct_docs.join(
        representatives.hint("merge"), "digest", "left_semi"
    ).select("row.*")
