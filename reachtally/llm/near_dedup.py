"""Near-duplicate clustering using BagMinHash LSH and exact weighted Jaccard similarity.

Documents whose signatures match in a band share a bucket. Comparing all pairs in a bucket would be
quadratic for a page with a million variants, so buckets are resolved in two passes:

1. Compare every member with the bucket's most central document. This merges most clusters.
2. In buckets that still span several clusters, compare only documents from different clusters that
   share one of their rarest shingles, as all similar bags do (prefix filtering, Xiao et al., 2008).
   A parity bitmap prunes most false candidates before texts are fetched (Sandes et al., 2020).

The resulting clusters are the same as those from an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachtally.llm.arrays import (
    KeyGroups,
    sizes_to_offsets,
    segment_sums,
    window_hashes,
)
from reachtally.llm.bag_minhash import Bags, compute_signatures
from reachtally.llm.blocks import BLOCK_BYTES, TextBlocks
from reachtally.llm.ids import filter_valid_ids, thinned_to
from reachtally.llm.pair_texts import join_pair_texts
from reachtally.llm.sizing import configure_for_long_texts
from reachtally.llm.texts import Texts, split_batches
from reachtally.operators.components import connected_components
from reachtally.operators.joins import lookup_join
from reachtally.sources.workspace import materialise

# Floating-point tolerance for the filters, so a pair exactly at the threshold is still verified.
_MARGIN = 1 - 1e-9
_PARITY_WORDS = 16


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_slots: int = 4,
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the smallest id in its near-duplicate cluster.

    Clusters are connected components of similar texts. Two texts are similar if the weighted
    Jaccard index of their shingle bags is at least `threshold`. Words are lowercased and split on
    ASCII whitespace. There are no false positives, and LSH misses a similar pair with probability
    `(1 - similarity**band_slots)**bands`, which is under 5e-8 at the defaults.

    A text shorter than one shingle only matches texts with the same words, so all null and blank
    texts form one cluster. Rows with a duplicate id yield one row, based on one of their texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    configure_for_long_texts(docs.sparkSession)
    method = _Method(threshold, shingle_words, bands, band_slots)
    docs = filter_valid_ids(docs).select(
        "doc_id", "text", F.xxhash64("text").alias("version")
    )
    signatures = docs.mapInArrow(
        method.sign,
        "doc_id long, version long, digest binary, size long, buckets array<long>",
    )
    signatures = signatures.groupBy("doc_id").agg(
        F.min(F.struct(*signatures.columns[1:])).alias("row")
    )
    signatures = materialise(signatures.select("doc_id", "row.*"))

    # Deduplicate identical bags up front, keeping the smallest id as the representative.
    representatives = materialise(
        signatures.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    members = materialise(
        _bucket_members(signatures.join(representatives, "doc_id", "left_semi"))
    )
    versions = members.select("doc_id", "version").distinct()
    texts = thinned_to(docs, members.select("doc_id")).join(
        versions, versions.columns, "left_semi"
    )
    texts = materialise(texts.distinct().drop("version"))

    clusters = _build_clusters(
        _verified(_pair_with_bucket_centres(members, threshold), texts, method)
    )
    unresolved = materialise(_find_unresolved_docs(members, clusters))
    if not unresolved.isEmpty():
        sketches = _build_overlap_sketches(
            materialise(texts.join(unresolved, "doc_id")), method
        )
        new_edges = _verified(
            _cross_cluster_candidates(sketches, threshold), texts, method
        )
        if not new_edges.isEmpty():
            clusters = _build_clusters(new_edges.union(clusters))

    cluster_by_digest = _with_class_id(representatives, clusters).select(
        "digest", "class_id"
    )
    return lookup_join(signatures, cluster_by_digest, ["digest"]).select(
        "doc_id", "class_id"
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that holds more than one document.

    `company` is the total size of all such buckets that the document belongs to.
    """
    entries = signatures.select(
        "doc_id", "version", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return (
        lookup_join(entries, shared_buckets, ["bucket"])
        .withColumn("company", centrality)
        .drop("count")
    )


def _pair_with_bucket_centres(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each member with its bucket's centre (highest `company`) if their sizes are close."""
    centre = F.max(F.struct("company", "doc_id", "size")).alias("centre")
    size_cols = ("size", "centre.size")
    return (
        lookup_join(members, members.groupBy("bucket").agg(centre), ["bucket"])
        .filter(F.least(*size_cols) >= F.greatest(*size_cols) * (threshold * _MARGIN))
        .select("doc_id", F.col("centre.doc_id").alias("other_id"))
    )


def _verified(pairs: DataFrame, texts: DataFrame, method: "_Method") -> DataFrame:
    """Return the (`doc_id`, `other_id`) pairs whose texts meet the similarity threshold."""
    id_cols = ("doc_id", "other_id")
    pairs = pairs.filter(F.col("doc_id") != F.col("other_id"))
    pairs = (
        pairs.select(F.least(*id_cols), F.greatest(*id_cols)).toDF(*id_cols).distinct()
    )
    pair_texts = join_pair_texts(pairs, texts)
    return materialise(
        pair_texts.mapInArrow(method.keep_similar, "doc_id long, other_id long")
    )


def _build_clusters(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` in `edges` with the smallest id in its component as `class_id`."""
    components = materialise(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = lookup_join(components, min_ids, ["component"])
    return materialise(clusters.select(F.col("node").alias("doc_id"), "class_id"))


def _with_class_id(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = rows.join(clusters, "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _find_unresolved_docs(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Find documents in buckets that span several clusters and still have uncompared pairs."""
    members = _with_class_id(members.select("bucket", "doc_id"), clusters)
    is_mixed = (F.min("class_id") < F.max("class_id")) & (F.count("*") > 2)
    mixed_buckets = (
        members.groupBy("bucket").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    return (
        lookup_join(members, mixed_buckets, ["bucket"])
        .select("doc_id", "class_id")
        .distinct()
    )


def _build_overlap_sketches(docs: DataFrame, method: "_Method") -> DataFrame:
    """Build a sketch per document that bounds its overlap with documents in other clusters.

    - `private`: the total weight of its shingles that appear in no other cluster.
    - `parity`: a bitmap in which each of its remaining shingles flips one bit per occurrence.
    - `prefix`: the rarest of those shingles, each with its inclusive suffix weight in rarity order
      as `rest`. A similar bag must share one before `rest` drops below `threshold * size`.
    """
    blocks = TextBlocks.of(docs, BLOCK_BYTES, "class_id")
    shingle_stats = blocks.pool(
        method.count_holders, [np.add, np.minimum, np.maximum], key_bytes=6
    )
    schema = (
        "doc_id long, class_id long, size long, private long, parity array<long>, "
        "prefix array<struct<shingle: long, rest: long>>"
    )
    return materialise(blocks.apply(method.outline, schema, shingle_stats))


def _cross_cluster_candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return cross-cluster pairs whose sketches allow enough overlap to meet the threshold.

    The rarest shingle common to such a pair appears early in the smaller bag's prefix. Only those
    entries probe for matches, and entries in a shingle's largest cluster never join each other.
    """
    overlap_ratio = threshold / (1 + threshold) * _MARGIN
    is_probe = F.col("rest") >= F.col("size") * (2 * overlap_ratio)
    prefixes = sketches.select("doc_id", "class_id", "size", F.inline("prefix"))
    by_cluster = prefixes.groupBy("shingle", "class_id").agg(
        F.count("*").alias("count"),
        F.min(F.when(is_probe, F.col("size"))).alias("smallest"),
    )
    by_shingle = by_cluster.groupBy("shingle").agg(
        F.max(F.struct("count", "class_id"))["class_id"].alias("main_class"),
        F.min("smallest").alias("smallest"),
    )
    entries = materialise(
        lookup_join(prefixes, by_shingle, ["shingle"])
        .filter(F.col("rest") >= (F.col("size") + F.col("smallest")) * overlap_ratio)
        .select(
            *prefixes.columns,
            (F.col("class_id") == F.col("main_class")).alias("in_main"),
        )
        .join(sketches.select("doc_id", "private", "parity"), "doc_id")
    )

    join_keys = ["shingle", "in_main"]
    probe_targets = F.when(F.col("in_main"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = entries.filter(is_probe).withColumn("in_main", F.explode(probe_targets))
    rename_map = {
        name: f"other_{name}" for name in entries.columns if name not in join_keys
    }
    total_size = F.col("size") + F.col("other_size")
    hamming_distances = (
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("other_parity")[word]))
        for word in range(_PARITY_WORDS)
    )
    min_difference = sum(hamming_distances, F.col("private") + F.col("other_private"))
    return (
        probes.join(entries.withColumnsRenamed(rename_map), join_keys)
        .filter(F.col("class_id") != F.col("other_class_id"))
        .filter(F.col("size") <= F.col("other_size"))
        .filter(F.least("rest", "other_rest") >= total_size * overlap_ratio)
        .filter(total_size - min_difference >= total_size * (2 * overlap_ratio))
        .select("doc_id", F.col("other_doc_id").alias("other_id"))
    )


@dataclass(frozen=True)
class _Method:
    """Similarity parameters and the text-processing steps that use them."""

    threshold: float
    shingle_words: int
    bands: int
    band_slots: int

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle bag digest and size, and its LSH bucket in every band."""
        for batch in split_batches(batches, size=2**19, rows=256):
            bags = Bags.of(batch["text"], self.shingle_words)
            offsets = np.arange(len(batch) + 1)
            slots = (
                compute_signatures(bags, self.bands * self.band_slots)
                .ravel()
                .astype(np.uint64)
            )
            band_starts = np.arange(0, len(slots), self.band_slots)
            buckets = window_hashes(slots, band_starts, self.band_slots)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "digest": Texts(
                        bags.digests().view(np.uint8).ravel(), offsets * 16
                    ).to_arrow(),
                    "size": bags.sizes,
                    "buckets": pa.ListArray.from_arrays(
                        offsets * self.bands, buckets.view(np.int64)
                    ),
                }
            )

    def keep_similar(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ids of text pairs whose exact similarity meets the threshold."""
        for batch in split_batches(batches):
            texts = pa.concat_arrays([batch["text"], batch["other_text"]])
            texts = texts.fill_null("").dictionary_encode()
            bags = Bags.of(texts.dictionary, self.shingle_words)
            left_idx, right_idx = texts.indices.to_numpy().reshape(2, -1)
            overlap = np.fromiter(map(bags.overlap, left_idx, right_idx), np.int64)
            similarity = overlap / (
                bags.sizes[left_idx] + bags.sizes[right_idx] - overlap
            )
            yield batch.select(["doc_id", "other_id"]).filter(
                similarity >= self.threshold
            )

    def count_holders(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct shingles with document frequency and min/max `class_id`."""
        bags = Bags.of(block["text"], self.shingle_words)
        groups = KeyGroups(bags.shingles)
        cluster_ids = block["class_id"].to_numpy()[bags.owners]
        id_bounds = (
            groups.reduce(ufunc, cluster_ids) for ufunc in (np.minimum, np.maximum)
        )
        return groups.pick(bags.shingles), np.column_stack((groups.sizes, *id_bounds))

    def outline(self, block: pa.Table, shingle_stats: np.ndarray) -> pa.Table:
        """Compute a sketch for each document in the block. See `_build_overlap_sketches`."""
        bags = Bags.of(block["text"], self.shingle_words)
        doc_freq, min_cluster, max_cluster = shingle_stats.reshape(-1, 3).T
        shingle_idx = KeyGroups(bags.shingles).numbers()
        doc_idx = bags.owners
        is_shared = (min_cluster < max_cluster)[shingle_idx]
        hashes = bags.shingles.view(np.int64)
        parity = np.zeros((len(block), _PARITY_WORDS), np.int64)
        flips = bags.weights & is_shared
        np.bitwise_xor.at(
            parity, (doc_idx, (hashes >> 6) % _PARITY_WORDS), flips << (hashes & 63)
        )

        order = np.lexsort((doc_freq[shingle_idx], doc_idx))
        cum_weights = sizes_to_offsets(bags.weights[order])
        suffix_weights = cum_weights[bags.offsets[doc_idx + 1]] - cum_weights[:-1]
        in_prefix = is_shared[order] & (
            suffix_weights >= bags.sizes[doc_idx] * (self.threshold * _MARGIN)
        )
        prefix = pa.record_batch(
            {"shingle": hashes[order[in_prefix]], "rest": suffix_weights[in_prefix]}
        )
        prefix_offsets = sizes_to_offsets(in_prefix)[bags.offsets]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "class_id": block["class_id"],
                "size": bags.sizes,
                "private": segment_sums(bags.weights * ~is_shared, bags.offsets),
                "parity": list(parity),
                "prefix": pa.ListArray.from_arrays(
                    prefix_offsets, prefix.to_struct_array()
                ),
            }
        )
