"""Candidate pruning for Jaccard join clusters that contain very many unlinked documents.

Pages built from the same template match on many sketch parts, even when each page's unique content
keeps it below the similarity threshold with all others. A shingle unique to one document cannot be
in any intersection, so the shared shingles determine the document's *reach*: an upper bound on the
size of any set similar to it.

The smaller set of a similar pair has a reach of at least its own size. A cluster's *hub* is its
smallest such member, so a document whose reach is below the hub's size has no match in the cluster
and is pruned from it. The hub is also the page that adds the least to the template, which makes it
the most likely match for the remaining members.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.blocks import (
    DocumentBlocks,
    KeyCounts,
    KeyGroups,
    resolve_global_counts,
)
from loadwright.llm.parity_sketch import ShingleHashSets, JaccardSimilarity
from loadwright.llm.runtime import Steps, look_up


def prune_candidates(
    candidates: DataFrame,
    oversized_clusters: DataFrame,
    similarity: JaccardSimilarity,
    steps: Steps,
) -> DataFrame:
    """Remove from each candidate's `clusters` the oversized ones in which it cannot have a match.

    Candidates with no remaining clusters are dropped. The rest get a `hubs` column with the hub ids
    of the oversized clusters they remain in; it is null for candidates that were never in one.
    """
    members = candidates.select(
        "doc_id", "n_shingles", F.explode("clusters").alias("cluster")
    )
    members = steps.temporary(
        look_up(members, oversized_clusters, "cluster", "left_semi")
    )
    member_docs = look_up(candidates, members.select("doc_id"), "doc_id", "left_semi")
    members = steps.temporary(
        members.join(_compute_reach_bounds(member_docs, similarity, steps), "doc_id")
    )

    reach = F.col("reach")
    smallest_member = F.min(F.struct("n_shingles", "doc_id")).alias("hub")
    hubs = (
        members.filter(reach >= F.col("n_shingles"))
        .groupBy("cluster")
        .agg(smallest_member)
    )
    members = look_up(members, steps.temporary(hubs), "cluster", "left")
    eligible_hub_id = F.when(reach >= F.col("hub.n_shingles"), F.col("hub.doc_id"))
    by_document = members.groupBy("doc_id").agg(
        F.collect_set(eligible_hub_id).alias("hubs"),
        F.collect_list(F.when(eligible_hub_id.isNull(), F.col("cluster"))).alias(
            "out_of_reach"
        ),
    )
    remaining_clusters = F.coalesce(
        F.array_except("clusters", "out_of_reach"), "clusters"
    )
    return steps.temporary(
        candidates.join(steps.temporary(by_document), "doc_id", "left")
        .withColumn("clusters", remaining_clusters)
        .filter(F.size("clusters") > 0)
        .drop("out_of_reach")
    )


def _compute_reach_bounds(
    documents: DataFrame, similarity: JaccardSimilarity, steps: Steps
) -> DataFrame:
    """Compute each document's `reach` bound.

    A hash collision makes a shingle count as shared, which can only loosen the bound.
    """
    blocks = DocumentBlocks(documents.select("doc_id", "text"), steps.temporary)
    deltas_df = blocks.tally(
        lambda block: _count_shingles(block, similarity)[-1], np.uint32
    )
    compute_bounds = partial(_compute_block_reach_bounds, similarity, blocks.count_type)
    return blocks.apply(
        compute_bounds, steps.temporary(deltas_df), "doc_id long, reach long"
    )


def _count_shingles(
    block: pa.Table, similarity: JaccardSimilarity
) -> tuple[ShingleHashSets, KeyGroups, KeyCounts]:
    shingle_sets = ShingleHashSets.of(block["text"], similarity.shingle_words)
    groups = KeyGroups(shingle_sets.hashes)
    return shingle_sets, groups, KeyCounts(groups.keys, groups.sizes)


def _compute_block_reach_bounds(
    similarity: JaccardSimilarity,
    count_type: np.dtype,
    block: pa.Table,
    tally: pa.Table,
) -> pa.Table:
    shingle_sets, groups, local_counts = _count_shingles(block, similarity)
    is_shared = groups.spread(
        resolve_global_counts(local_counts, tally, count_type).counts > 1
    )
    n_shared = np.bincount(shingle_sets.texts[is_shared], minlength=len(block))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "reach": similarity.reach(shingle_sets.sizes, n_shared),
        }
    )
