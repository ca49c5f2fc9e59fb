"""Near-duplicate detection: find candidates with MinHash LSH, filter by odd sketch, and verify by exact Jaccard.

Candidate pairs are never materialized as a table. Documents with identical shingle sets are deduplicated first.
Those that share a band form a bucket, which is split into tiles of bounded size. A task compares the members of a
tile and emits only the edges needed to connect them. Buckets that need several tiles take two passes. The first
compares within blocks, which connects a large cluster of near-duplicates in linear time. The second compares across
blocks, skipping pairs already in the bucket's largest component. When boilerplate puts many unrelated documents in
one bucket, a single shingle frequency count first prunes those with too many unique shingles to match any other.
Bucket sizes are therefore never capped, and no edge between components is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from moodtide.llm.batches import lists_to_matrix, group_sorted_batches
from moodtide.llm.components import connected_components
from moodtide.llm.minhash import MinHasher, pairwise_hamming_distances
from moodtide.llm.scratch import Scratch, materialize
from moodtide.scaling.joins import fits_broadcast, prefilter_by_bitmap
from moodtide.scaling.partitions import ensure_parallelism, compute_partition_count

# A document uses one unit of block capacity, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1024
# The first pass does not replicate blocks, so smaller blocks simply mean fewer comparisons.
_FIRST_VISIT_PARTS = 8
# Bucket tables are small, so coalesce them to one file per this many distinct shingle sets.
_SETS_PER_FILE = 100_000
# Above this many blocks outside a bucket's largest component, counting shingles is cheaper than pairing blocks.
_CROWDED_BLOCKS = 4


def near_duplicate_classes(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    min_percent: int = 80,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that representative. Null and
    blank texts have no shingles and never match. Rows that share an id form one graph node. Rows with a null id never
    match and are kept. Only ``doc_id`` and ``text`` are read. ``block_size`` limits how many documents a task compares
    at once and does not affect the result. Texts are never truncated, and empty input gives empty output.
    """
    docs = ensure_parallelism(docs.select(col("doc_id").cast("long"), "text"))
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.store(hasher.sign(docs).drop("text"))
        eligible = signatures.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        unique_sets = scratch.store(_deduplicate_shingle_sets(eligible))
        representatives = unique_sets.filter("has_copies").select(
            "digest", col("doc_id").alias("other")
        )
        exact_edges = eligible.join(representatives, "digest").select("doc_id", "other")

        matcher = _TileMatcher(hasher, min_percent)
        members = _find_bucket_members(
            unique_sets, math.ceil(block_size / _FIRST_VISIT_PARTS), scratch
        )
        edges = matcher.links(_tiles_within_blocks(members), unique_sets, docs, scratch)
        components = connected_components(
            scratch.store(edges.union(exact_edges)), scratch
        )
        multi_block = members.filter(col("n_blocks") > 1)
        if not multi_block.isEmpty():
            multi_block = scratch.store(_with_component_id(multi_block, components))
            layout = scratch.store(_plan_block_layout(multi_block, block_size))
            skewed = layout.filter(col("n_outer") > _CROWDED_BLOCKS)
            if not skewed.isEmpty():
                isolated = matcher.loners(
                    multi_block.join(skewed, "bucket", "left_semi"),
                    unique_sets,
                    docs,
                    scratch,
                )
                multi_block = scratch.store(
                    multi_block.join(isolated, ["bucket", "digest"], "left_anti")
                )
                layout = scratch.store(_plan_block_layout(multi_block, block_size))
            edges = scratch.store(
                matcher.links(
                    _tiles_across_blocks(multi_block, layout),
                    unique_sets,
                    docs,
                    scratch,
                )
            )
            components = (
                components
                if edges.isEmpty()
                else connected_components(edges.union(components), scratch)
            )

        clusters = _with_component_id(
            signatures.select("doc_id", "n_shingles"), components
        )
        return materialize(
            clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher(), min_percent: int = 80
) -> DataFrame:
    """Return each cluster's representative with all its columns, deduplicating rows with the same id and text."""
    clusters = near_duplicate_classes(docs, hasher, min_percent).dropna(subset="doc_id")
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count"), "surplus"
    )
    hinted_ids = (
        broadcast(duplicate_ids) if fits_broadcast(duplicate_ids) else duplicate_ids
    )
    same_id = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.join(hinted_ids, same_id, "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(hinted_ids.filter("kept"), same_id, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    return signatures.groupBy("digest").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("has_copies"),
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
    )


def _find_bucket_members(
    unique_sets: DataFrame, block_size: int, scratch: Scratch
) -> DataFrame:
    """Return the members of non-singleton buckets, deduplicating identical buckets by keeping the lowest band."""
    weight = (1 + col("n_shingles") / _SHINGLES_PER_PLACE).cast("int").alias("places")
    entries = unique_sets.select(
        "doc_id", "digest", weight, posexplode("bands").alias("band", "bucket")
    )
    n_files = compute_partition_count(
        unique_sets.sparkSession, unique_sets.count(), _SETS_PER_FILE
    )
    collisions = scratch.store(
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket")
        .coalesce(n_files)
    )
    members = prefilter_by_bitmap(entries, collisions, "bucket").join(
        collisions, "bucket", "left_semi"
    )
    buckets = members.groupBy("band", "bucket").agg(
        bit_xor(xxhash64("digest")).alias("membership"),
        F.min("doc_id").alias("pivot"),
        ceil(F.sum("places") / block_size).alias("n_blocks"),
    )
    unique_buckets = buckets.groupBy("membership", "pivot", "n_blocks").agg(
        min_by("bucket", "band").alias("bucket")
    )
    unique_buckets = scratch.store(unique_buckets.drop("membership").coalesce(n_files))
    return scratch.store(
        prefilter_by_bitmap(entries, unique_buckets, "bucket").join(
            unique_buckets, "bucket"
        )
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("digest", "bucket"), n_blocks)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's pivot (lowest id) to each to connect matches across blocks."""
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(col("doc_id") == col("pivot"), all_blocks).otherwise(
        array(_block_id(col("n_blocks")))
    )
    return members.withColumn("block", explode(blocks)).select(
        xxhash64("bucket", "block").alias("tile"),
        "band",
        "digest",
        col("doc_id").alias("component_id"),
    )


def _plan_block_layout(members: DataFrame, block_size: int) -> DataFrame:
    """For each multi-component bucket, return its largest component and the block counts for it and for the rest."""
    component_sizes = members.groupBy("bucket", "component_id").agg(
        F.sum("places").alias("places")
    )
    layout = component_sizes.groupBy("bucket").agg(
        max_by("component_id", struct("places", "component_id")).alias("core"),
        ceil(F.max("places") / block_size).alias("n_core"),
        ceil((F.sum("places") - F.max("places")) / block_size).alias("n_outer"),
    )
    return layout.filter(col("n_outer") > 0)


def _tiles_across_blocks(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Build two-block tiles that pair each block outside a bucket's largest component with every other block."""
    n_core, n_outer, block, partner = map(
        col, ("n_core", "n_outer", "block", "partner")
    )
    in_core = col("component_id") == col("core")
    paired = (
        members.join(layout, "bucket")
        .withColumn(
            "block",
            when(in_core, n_outer + _block_id(n_core)).otherwise(_block_id(n_outer)),
        )
        .withColumn(
            "partner",
            explode(sequence(lit(0), n_outer + when(in_core, 0).otherwise(n_core) - 1)),
        )
    )
    tile = xxhash64("bucket", least(block, partner), greatest(block, partner))
    return paired.filter(block != partner).select(
        tile.alias("tile"), "band", "digest", "component_id"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


@dataclass(frozen=True)
class _TileMatcher:
    """Finds matching pairs within tiles. Full shingle sets are loaded only for members that pass the sketch filter."""

    hasher: MinHasher
    min_percent: int

    def links(
        self,
        tiles: DataFrame,
        unique_sets: DataFrame,
        docs: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        with_sketches = tiles.join(unique_sets.drop("has_copies"), "digest")
        candidates = scratch.store(
            _partition_by_tile(with_sketches).mapInArrow(
                self._sift, with_sketches.schema
            )
        )
        return _partition_by_tile(self._with_shingles(candidates, docs)).mapInArrow(
            self._confirm, "doc_id long, other long"
        )

    def loners(
        self,
        members: DataFrame,
        unique_sets: DataFrame,
        docs: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Return the members that share too few shingles with all other members combined to match any of them."""
        member_sets = scratch.store(
            unique_sets.join(members, "digest", "left_semi").select(
                "doc_id", "digest", "n_shingles"
            )
        )
        set_id = xxhash64("digest").alias("owner")
        occurrences = self._with_shingles(member_sets, docs).select(
            set_id, explode("shingles").alias("shingle")
        )
        frequencies = occurrences.groupBy("shingle").agg(
            count("*").alias("n_sets"), F.min("owner").alias("owner")
        )
        unique_counts = frequencies.filter(col("n_sets") == 1).groupBy("owner").count()
        is_isolated = 100 * (col("n_shingles") - col("count")) < self.min_percent * col(
            "n_shingles"
        )
        isolated = (
            member_sets.select("digest", "n_shingles", set_id)
            .join(unique_counts, "owner")
            .filter(is_isolated)
        )
        return scratch.store(
            members.join(isolated, "digest", "left_semi").select("bucket", "digest")
        )

    def _with_shingles(self, members: DataFrame, docs: DataFrame) -> DataFrame:
        shingle_sets = self.hasher.with_sets(
            prefilter_by_bitmap(docs, members, "doc_id")
        ).drop("text")
        return members.join(
            shingle_sets.dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"]
        )

    def _candidates(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each tile that has candidate pairs, with their mask. A pair counts only in its first shared band."""
        max_distance = self.hasher.max_differing_bits(self.min_percent / 100)
        for _, tile_batches in group_sorted_batches(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            sizes = tile["n_shingles"].to_numpy()
            components = tile["component_id"].to_numpy()
            large_enough = 100 * sizes[:, None] >= self.min_percent * sizes
            pair_mask = (
                large_enough & large_enough.T & (components[:, None] != components)
            )
            if pair_mask.any():
                pair_mask &= (
                    pairwise_hamming_distances(lists_to_matrix(tile["sketch"]))
                    <= max_distance
                )
            if pair_mask.any():
                for band_keys in np.ascontiguousarray(
                    lists_to_matrix(tile["bands"]).T[: tile["band"][0].as_py()]
                ):
                    pair_mask &= band_keys[:, None] != band_keys
            if pair_mask.any():
                yield tile, pair_mask

    def _sift(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, pair_mask in self._candidates(batches):
            yield tile.filter(pair_mask.any(axis=1))

    def _confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, pair_mask in self._candidates(batches):
            shingles = [row.values.to_numpy() for row in tile["shingles"]]
            components, edges = tile["component_id"].to_numpy().copy(), []
            for row, is_candidate in enumerate(np.triu(pair_mask)):
                for other in np.flatnonzero(
                    is_candidate & (components != components[row])
                ):
                    if components[other] != components[row] and self._are_similar(
                        shingles[row], shingles[other]
                    ):
                        components[components == components[other]] = components[row]
                        edges.append((row, other))
            if edges:
                yield pa.record_batch(
                    [tile["doc_id"].take(indices) for indices in np.transpose(edges)],
                    ["doc_id", "other"],
                )

    def _are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            first.take(first.searchsorted(second), mode="clip") == second
        )
        return 100 * intersection_size >= self.min_percent * (
            len(first) + len(second) - intersection_size
        )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id", "digest")
