"""Exact Jaccard self-join on word shingles using parity sketches, reduced to connected components.

1. Prefix filtering: count sketch parts across the corpus and keep each document's rarest parts,
   only as many as the pigeonhole principle requires. Most documents then share no parts and need no
   further work, and boilerplate does not create candidate pairs from otherwise unrelated documents.
2. Candidate generation: join documents on the remaining parts. A part's *cluster* is the minimum
   id hash of the documents containing it, so the many parts shared by a group of duplicates
   collapse into a few clusters.
3. Verification: compare documents in tiles of bounded size, first by the Hamming distance of their
   sketches, then by their exact shingle sets. Pairs that are already connected are skipped.

A linear-cost first pass chains together documents with the same main cluster, which resolves
duplicate groups of any size. The second pass compares all pairs in each cluster that are still in
different components, so no link is missed. Clusters that would produce too many pairs are first
pruned with an exact bound and compared against a single hub document (see `crowded_clusters`).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_offsets, changes, mix, find_run_boundaries
from loadwright.llm.blocks import (
    DocumentBlocks,
    KeyCounts,
    KeyGroups,
    resolve_global_counts,
)
from loadwright.llm.components import EDGE_SCHEMA, find_connected_components
from loadwright.llm.crowded_clusters import prune_candidates
from loadwright.llm.documents import select_document_texts, exclude_ids
from loadwright.llm.link_counts import count_links_per_document
from loadwright.llm.parity_sketch import (
    ShingleHashSets,
    JaccardSimilarity,
    SketchParts,
    hamming_distances,
)
from loadwright.llm.runtime import Steps, look_up

SLICE_BYTES = 1 << 20
# Per-document overhead added to the text size when sizing slices. Bounds the pairs per tile.
_DOCUMENT_WEIGHT = 256
_FINE_SLICES = 8
# With this many duplicates per slice, almost every one is linked to another.
_CHAINED_DOCUMENTS = 64
# Tiling replicates a cluster once per open slice. Pruning costs about as much as this many copies.
CROWDED_SLICES = 4
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, clusters array<long>, main_cluster long, weight long, "
    "text binary"
)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    slice_bytes: int = SLICE_BYTES,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    forms a single shingle; a null, empty or blank text has no shingles and matches nothing. The
    threshold is inclusive. Rows with a null id are dropped, rows sharing an id count as one
    document, and other columns are ignored. `slice_bytes` bounds per-task memory and does not
    affect the result.

    `count_links` adds `n_links`, the number of other documents similar to each one. Unlike finding
    components, this is quadratic in the number of distinct texts in a near-duplicate group.
    """
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    with Steps(documents.sparkSession) as steps:
        blocks = DocumentBlocks(select_document_texts(documents), steps.temporary)
        key_counts = blocks.tally(
            lambda block: _sketch_block(block, similarity)[-1], np.uint32
        )
        choose_clusters = partial(_choose_clusters, similarity, blocks.count_type)
        sketched = steps.temporary(
            blocks.apply(choose_clusters, steps.temporary(key_counts), _SKETCH_SCHEMA)
        )
        # Cap the weight so that even a very long document counts as at most one slice.
        weight = F.least("weight", F.lit(slice_bytes))
        candidates = sketched.filter(F.col("main_cluster").isNotNull()).withColumn(
            "weight", weight
        )
        exact_edges = steps.temporary(_link_exact_duplicates(candidates, steps))
        candidates = look_up(candidates, exact_edges, "doc_id", "left_anti")

        def compare_tiles(tiles: DataFrame) -> DataFrame:
            by_tile = tiles.groupBy("cluster", "left", "right")
            return steps.temporary(
                by_tile.applyInArrow(
                    lambda t: _link_components(similarity, t), EDGE_SCHEMA
                )
            )

        linked = find_connected_components(
            compare_tiles(_build_chain_tiles(candidates, slice_bytes, steps)), steps
        )
        labelled = _with_components(candidates, linked)
        clusters = _find_unresolved_clusters(labelled, slice_bytes, steps)
        oversized_clusters = clusters.filter(F.col("n_open") > CROWDED_SLICES).select(
            "cluster"
        )
        if not oversized_clusters.isEmpty():
            candidates = prune_candidates(
                labelled, oversized_clusters, similarity, steps
            )
            hub_edges = compare_tiles(_build_hub_tiles(candidates, slice_bytes, steps))
            linked = find_connected_components(linked.union(hub_edges), steps)
            labelled = _with_components(candidates.drop("component_id"), linked)
            clusters = _find_unresolved_clusters(labelled, slice_bytes, steps)
        remaining_edges = compare_tiles(_open_tiles(labelled, clusters))
        components = find_connected_components(
            exact_edges.union(linked).union(remaining_edges), steps
        )
        result = _with_components(sketched.select("doc_id", "n_shingles"), components)
        if count_links:
            counts = count_links_per_document(
                candidates, exact_edges, similarity, slice_bytes, steps
            )
            result = look_up(result, counts, "doc_id", "left").fillna(0, "n_links")
        return steps.lasting(result)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the lowest-id document of each `find_near_duplicates` component, with all columns."""
    components = find_near_duplicates(documents, shingle_words, threshold)
    return exclude_ids(
        documents, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def _sketch_block(
    block: pa.Table, similarity: JaccardSimilarity
) -> tuple[ShingleHashSets, SketchParts, KeyGroups, KeyCounts]:
    hash_sets = ShingleHashSets.of(block["text"], similarity.shingle_words)
    parts = hash_sets.parts(similarity)
    groups = KeyGroups(parts.keys)
    id_hashes = mix(block["doc_id"].to_numpy().view(np.uint64)).astype(np.uint32)
    min_id_hashes = groups.reduce(np.minimum, id_hashes[parts.texts][parts.sketches])
    return hash_sets, parts, groups, KeyCounts(groups.keys, groups.sizes, min_id_hashes)


def _choose_clusters(
    similarity: JaccardSimilarity,
    count_type: np.dtype,
    block: pa.Table,
    tally: pa.Table,
) -> pa.Table:
    """Assign each document to the clusters of its shared parts that pass the prefix filter."""
    hash_sets, parts, groups, local_counts = _sketch_block(block, similarity)
    global_counts = resolve_global_counts(local_counts, tally, count_type)
    key_indices = groups.spread(np.arange(len(local_counts.keys)))
    is_shared = (global_counts.counts > 1)[key_indices]
    prefix_lengths = (
        np.bincount(parts.sketches[is_shared], minlength=len(parts.spare)) - parts.spare
    )
    is_candidate = is_shared & (prefix_lengths > 0)[parts.sketches]
    sketch_ids = parts.sketches[is_candidate]
    key_indices = key_indices[is_candidate]
    rarest_first = np.lexsort(
        (key_indices, global_counts.counts[key_indices], sketch_ids)
    )
    sketch_ids = sketch_ids[rarest_first]
    key_indices = key_indices[rarest_first]
    in_prefix = (
        np.arange(len(sketch_ids)) - np.searchsorted(sketch_ids, sketch_ids)
        < prefix_lengths[sketch_ids]
    )

    memberships = parts.texts[sketch_ids] << 32 | global_counts.tags[key_indices]
    text_ids, clusters = np.divmod(np.unique(memberships[in_prefix]), 1 << 32)
    n_clusters = np.bincount(text_ids, minlength=len(block))
    is_unclustered = n_clusters == 0
    text = block["text"].cast(pa.binary())
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": hash_sets.sizes,
            "clusters": pa.ListArray.from_arrays(
                lengths_to_offsets(n_clusters), clusters
            ),
            "main_cluster": pa.array(
                _select_main_clusters(memberships, len(block)), mask=is_unclustered
            ),
            "weight": pc.binary_length(text).to_numpy() + np.int64(_DOCUMENT_WEIGHT),
            "text": text.take(pa.array(np.arange(len(block)), mask=is_unclustered)),
        }
    )


def _select_main_clusters(memberships: np.ndarray, n_texts: int) -> np.ndarray:
    """Return, for each text, the cluster with the largest number of its shared parts."""
    unique_memberships, n_parts = np.unique(memberships, return_counts=True)
    text_ids, clusters = np.divmod(
        unique_memberships[np.lexsort((-n_parts, unique_memberships >> 32))], 1 << 32
    )
    main_clusters = np.zeros(n_texts, np.int64)
    main_clusters[text_ids[changes(text_ids)]] = clusters[changes(text_ids)]
    return main_clusters


def _link_exact_duplicates(candidates: DataFrame, steps: Steps) -> DataFrame:
    """Link identical texts to the one with the lowest id, which represents them in comparisons."""
    digests = candidates.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    members = look_up(digests, steps.temporary(groups.filter(F.col("n") > 1)), "digest")
    duplicates = members.filter(F.col("doc_id") > F.col("first"))
    return duplicates.select("doc_id", F.col("first").alias("component_id"))


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = look_up(rows, components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _hash_slice(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_slices)


def _build_chain_tiles(
    candidates: DataFrame, slice_bytes: int, steps: Steps
) -> DataFrame:
    """Split each main cluster into slices and build a tile for each pair of adjacent slices."""
    members = candidates.withColumnRenamed("main_cluster", "cluster")
    slices_by_weight = F.sum("weight") / slice_bytes
    slice_count = F.ceil(
        F.greatest(slices_by_weight, F.count("*") / _CHAINED_DOCUMENTS)
    ).alias("n")
    sizes = members.groupBy("cluster").agg(slice_count)
    members = look_up(
        members, steps.temporary(sizes.filter(F.col("n") > 2)), "cluster", "left"
    )
    n_slices = F.coalesce("n", F.lit(2))
    slice_id = _hash_slice(n_slices)
    tiles = F.explode(
        F.sequence(F.greatest(slice_id - 1, F.lit(0)), F.least(slice_id, n_slices - 2))
    )
    return members.select("cluster", tiles.alias("left"), "doc_id", "text").withColumns(
        {
            "right": F.col("left"),
            "slice": F.col("left"),
            "component_id": F.col("doc_id"),
        }
    )


def _build_hub_tiles(
    candidates: DataFrame, slice_bytes: int, steps: Steps
) -> DataFrame:
    """Split each hub's documents into slices and build a tile pairing the hub with each slice."""
    members = candidates.withColumn("cluster", F.explode("hubs"))
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("weight") / slice_bytes).alias("n")
    )
    is_hub = F.col("doc_id") == F.col("cluster")
    slice_id = F.when(is_hub, 0).otherwise(1 + _hash_slice(F.col("n")))
    tiles = F.when(is_hub, F.sequence(F.lit(1), "n")).otherwise(F.array(slice_id))
    return look_up(members, steps.temporary(sizes), "cluster").select(
        "cluster",
        F.lit(0).alias("left"),
        F.explode(tiles).alias("right"),
        slice_id.alias("slice"),
        "doc_id",
        "component_id",
        "text",
    )


def _find_unresolved_clusters(
    candidates: DataFrame, slice_bytes: int, steps: Steps
) -> DataFrame:
    """Return multi-component clusters, with slice counts for the `heaviest` and for the rest."""
    members = candidates.withColumn("cluster", F.explode("clusters"))
    weights = members.groupBy("cluster", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    open_weight = F.sum("weight") - F.max("weight")
    # Documents outside the heaviest component (open) are replicated once per slice of that
    # component (settled), so use smaller settled slices only when there is little to replicate.
    capped_open_weight = F.least(open_weight, F.lit(slice_bytes))
    settled_slice_bytes = F.greatest(
        capped_open_weight, F.lit(slice_bytes / _FINE_SLICES)
    )
    clusters = weights.groupBy("cluster").agg(
        F.max_by("component_id", "weight").alias("heaviest"),
        F.ceil(F.max("weight") / settled_slice_bytes).alias("n_settled"),
        F.ceil(open_weight / slice_bytes).alias("n_open"),
    )
    return steps.temporary(clusters.filter(F.col("n_open") > 0))


def _open_tiles(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build tiles for all slice pairs in each cluster, except pairs within its heaviest component.

    The slices of the other components are numbered first, so they are the `left` of every tile.
    """
    members = look_up(
        candidates.withColumn("cluster", F.explode("clusters")), clusters, "cluster"
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    in_heaviest = F.col("component_id") == F.col("heaviest")
    slice_id = F.when(in_heaviest, n_open + _hash_slice(n_settled)).otherwise(
        _hash_slice(n_open)
    )
    n_partners = F.when(in_heaviest, n_open).otherwise(n_open + n_settled)
    members = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return members.select(
        "cluster",
        F.least(slice_id, "partner").alias("left"),
        F.greatest(slice_id, "partner").alias("right"),
        slice_id.alias("slice"),
        "doc_id",
        "component_id",
        "text",
    )


def _link_components(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Return edges between components that connect all similar pairs across the tile's slices."""
    tile = tile.sort_by([("slice", "ascending"), ("doc_id", "ascending")])
    components = tile["component_id"].to_numpy().copy()
    texts = tile["text"].to_pylist()
    n_left = find_run_boundaries(tile["slice"].to_numpy())[1]
    is_self_join = tile["left"][0] == tile["right"][0]
    hash_sets = ShingleHashSets.of(tile["text"], similarity.shingle_words)
    sketches, edges = hash_sets.folded(), []
    for row in range(n_left):
        start = row + 1 if is_self_join else n_left
        other_rows = start + np.flatnonzero(components[start:] != components[row])
        max_distances = similarity.max_pair_difference(
            hash_sets.sizes[other_rows] + hash_sets.sizes[row]
        )
        candidate_rows = other_rows[
            hamming_distances(sketches[row], sketches[other_rows]) <= max_distances
        ]
        shingles = similarity.shingles(texts[row]) if len(candidate_rows) else set()
        for other in candidate_rows:
            min_id, max_id = sorted((components[row], components[other]))
            if min_id != max_id and similarity.holds(
                shingles, similarity.shingles(texts[other])
            ):
                edges.append((max_id, min_id))
                components[components == max_id] = min_id
    doc_ids, component_ids = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"doc_id": doc_ids, "component_id": component_ids})
