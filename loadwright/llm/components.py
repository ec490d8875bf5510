"""Connected components of a document graph, each labeled with its minimum id.

Each iteration hash-partitions the edges by their larger endpoint. A task contracts its edges into
stars rooted at the minimum reachable ids, then pointer jumping redirects each edge to its target's
parent. Neither step adds edges or changes connectivity, and the edges of a high-degree root are
never collected into one group.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.runtime import Steps, look_up

EDGE_SCHEMA = "doc_id long, component_id long"
EDGES_PER_TASK = 250_000


def find_connected_components(
    links: DataFrame, steps: Steps, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per non-root id, mapping it to the minimum id in its component.

    `links` must be materialized, with every edge pointing to a smaller id.
    """
    while n_tasks := ceil(links.count() / links_per_task):
        bucketed_df = links.withColumn(
            "task", F.pmod(F.xxhash64("doc_id"), F.lit(n_tasks))
        )
        stars_df = steps.temporary(
            bucketed_df.groupBy("task").applyInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        if n_tasks == 1:
            return stars_df
        min_targets_df = stars_df.groupBy("doc_id").agg(F.min("component_id"))
        parents_df = steps.temporary(min_targets_df.toDF("component_id", "further"))
        joined_df = steps.temporary(
            look_up(stars_df, parents_df, "component_id", "left")
        )
        n_links, n_redirected = joined_df.agg(F.count("*"), F.count("further")).first()
        if not n_redirected and n_links == parents_df.count():
            return stars_df
        new_parent = F.coalesce("further", "component_id")
        links = joined_df.select("doc_id", new_parent.alias("component_id"))
    return links


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.stack([links["doc_id"].to_numpy(), links["component_id"].to_numpy()])
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(ids))
    return pa.table({"doc_id": ids[is_leaf], "component_id": ids[roots[is_leaf]]})
