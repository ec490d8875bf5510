"""Count each document's links in the Jaccard similarity join without materialising the pairs.

Each cluster is split into slices, and each pair of slices forms a tile that returns one count per
text. A pair of texts that shares several clusters is counted only in the one with the lowest id.
Identical texts are compared once and weighted by their number of occurrences.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_boundaries
from loadwright.llm.parity_sketch import (
    ShingleHashSets,
    JaccardSimilarity,
    hamming_distances,
)
from loadwright.llm.runtime import Steps, look_up, per_group


def count_links_per_document(
    distinct_texts: DataFrame,
    duplicates: DataFrame,
    similarity: JaccardSimilarity,
    slice_bytes: int,
    steps: Steps,
) -> DataFrame:
    """Return `doc_id` and `n_links` for each document with at least one link.

    `distinct_texts` has one canonical row per text, with its `clusters` and `weight`. `duplicates`
    maps every other document's `doc_id` to the id of its canonical row, in `component_id`.
    """
    duplicate_map = duplicates.select(
        F.col("doc_id").alias("copy"), F.col("component_id").alias("doc_id")
    )
    duplicate_counts = steps.temporary(
        duplicate_map.groupBy("doc_id").agg(F.count("*").alias("n_copies"))
    )
    texts = look_up(distinct_texts, duplicate_counts, "doc_id", "left").fillna(
        0, "n_copies"
    )
    tiles = _build_all_pairs_tiles(texts, slice_bytes, steps).groupBy(
        "cluster", "left", "right"
    )
    tile_counts = per_group(
        tiles, partial(_count_tile_links, similarity), "doc_id long, n_links long"
    )
    totals = (
        tile_counts.union(duplicate_counts)
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    totals = steps.temporary(totals)
    duplicate_totals = look_up(duplicate_map, totals, "doc_id").select(
        "copy", "n_links"
    )
    return steps.temporary(totals.union(duplicate_totals))


def _build_all_pairs_tiles(
    texts: DataFrame, slice_bytes: int, steps: Steps
) -> DataFrame:
    members = texts.withColumn("cluster", F.explode("clusters"))
    cluster_sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("weight") / slice_bytes).alias("n_slices"),
        F.count("*").alias("n_texts"),
    )
    members = look_up(
        members, steps.temporary(cluster_sizes.filter(F.col("n_texts") > 1)), "cluster"
    )
    slice_id = F.pmod(F.xxhash64("doc_id"), "n_slices")
    paired_slice_id = F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    return members.withColumn("partner", paired_slice_id).select(
        "cluster",
        F.least(slice_id, "partner").alias("left"),
        F.greatest(slice_id, "partner").alias("right"),
        slice_id.alias("slice"),
        F.filter("clusters", lambda cluster_id: cluster_id < F.col("cluster")).alias(
            "lesser_clusters"
        ),
        "doc_id",
        "n_copies",
        "text",
    )


def _count_tile_links(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Count each text's linked documents in a tile, skipping pairs that share a lower cluster id."""
    tile = tile.sort_by("slice")
    n_left = find_run_boundaries(tile["slice"].to_numpy())[1]
    is_self_join = tile["left"][0] == tile["right"][0]
    sketches = ShingleHashSets.of(tile["text"], similarity.shingle_words).folded()
    shingles = _IndexedSets(map(similarity.shingles, tile["text"].to_pylist()))
    lesser_clusters = _IndexedSets(tile["lesser_clusters"].to_pylist())
    n_documents = tile["n_copies"].to_numpy() + 1
    n_links = np.zeros(len(tile), np.int64)
    for row in range(n_left):
        summed_sizes = shingles.sizes + shingles.sizes[row]
        max_diff = similarity.max_pair_difference(summed_sizes)
        other_rows = np.arange(row + 1 if is_self_join else n_left, len(tile))
        other_rows = other_rows[lesser_clusters.shared(row, other_rows) == 0]
        candidates = other_rows[
            hamming_distances(sketches[row], sketches[other_rows])
            <= max_diff[other_rows]
        ]
        matches = candidates[
            summed_sizes[candidates] - 2 * shingles.shared(row, candidates)
            <= max_diff[candidates]
        ]
        n_links[row] += n_documents[matches].sum()
        n_links[matches] += n_documents[row]
    return pa.table({"doc_id": tile["doc_id"], "n_links": n_links}).filter(n_links > 0)


class _IndexedSets:
    """Sets with integer-encoded members, for vectorised one-to-many intersections."""

    def __init__(self, sets: Iterable[Collection]):
        member_ids = defaultdict(count().__next__)
        encoded = [
            np.array([member_ids[member] for member in members], np.int32)
            for members in sets
        ]
        self.sizes = np.array([len(members) for members in encoded])
        self._members, self._bounds = np.concatenate(encoded), lengths_to_offsets(
            self.sizes
        )
        self._n_distinct = len(member_ids)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at `row` with each set in `other_rows`."""
        is_member = np.zeros(self._n_distinct, bool)
        is_member[self._members[self._bounds[row] : self._bounds[row + 1]]] = True
        sizes = self.sizes[other_rows]
        hits = is_member[self._members[concat_ranges(self._bounds[other_rows], sizes)]]
        return np.diff(lengths_to_offsets(hits)[lengths_to_offsets(sizes)])
