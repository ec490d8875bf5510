"""Score candidate offers within a task by summing link strengths for small batches of clients.

A client can be linked to the entire catalogue. Materialized as rows, these candidates would be many
times larger than the log and spill to disk. Instead they are scored in small arrays, and only the
top candidates are emitted as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Strength of an offer's self-link, which keeps the score of an already held offer negative.
HELD_OFFER_SCORE = -(2**63)
_LINKS_PER_BATCH = 1 << 16
# Up to this many scores per link, a dense score array is cheaper than sorting the links.
_DENSE_SCORES_PER_LINK = 4


class LinkTable:
    """Links `(soc, partner, strength, holders)` with integer strengths, indexed by offer.

    Partners are indexed in tie-break order: holders descending, then code ascending.
    A cell is a flat index into the score matrix: `client_index * num_partners + partner_index`.
    """

    def __init__(self, links: pa.Table):
        partners = links.group_by(["partner", "holders"]).aggregate([])
        partners = partners.sort_by(
            [("holders", "descending"), ("partner", "ascending")]
        )
        self._partners = partners["partner"].combine_chunks()
        self._holders = partners["holders"].to_numpy()
        self._socs = links["soc"].unique()
        sources = pc.index_in(links["soc"], self._socs).to_numpy()
        source_order = np.argsort(sources)
        self._targets = pc.index_in(links["partner"], self._partners).to_numpy()[
            source_order
        ]
        self._strengths = links["strength"].to_numpy()[source_order]
        self._counts = np.bincount(sources)
        self._ends = np.cumsum(self._counts)

    def best(self, baskets: pa.RecordBatch, top_k: int) -> Iterator[pa.RecordBatch]:
        """Yield the `top_k` linked offers per `(client_id, socs)` row, excluding held offers."""
        ranked = [
            result
            for batch in self._runs(baskets["socs"])
            for result in self._winners(*batch, top_k)
        ]
        if ranked:
            cells, scores, ranks = map(np.concatenate, zip(*ranked, strict=True))
            clients, partners = np.divmod(cells, len(self._partners))
            yield pa.record_batch(
                {
                    "client_id": baskets["client_id"].take(clients),
                    "soc": self._partners.take(partners),
                    "score": scores,
                    "holders": self._holders[partners],
                    "place": ranks,
                }
            )

    def _runs(self, baskets: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batch the client and offer indices of held offers with links. No client is split."""
        offers = pc.index_in(baskets.flatten(), self._socs)
        clients = pc.list_parent_indices(baskets).filter(offers.is_valid()).to_numpy()
        offers = offers.drop_null().to_numpy()
        _, client_starts = np.unique(clients, return_index=True)
        batch_ids = np.cumsum(self._counts[offers])[client_starts] // _LINKS_PER_BATCH
        batch_starts = client_starts[np.diff(batch_ids, prepend=-1) > 0].tolist()
        return (
            (clients[batch], offers[batch])
            for batch in map(slice, batch_starts, [*batch_starts[1:], None])
        )

    def _winners(
        self, clients: np.ndarray, offers: np.ndarray, top_k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield `(cells, scores, ranks)` in rank order for clients with candidates remaining."""
        cells, scores = self._scores(clients, offers)
        starts = np.searchsorted(cells, np.unique(clients) * len(self._partners))
        lengths = np.diff(starts, append=len(cells))
        for rank in range(1, top_k + 1):
            max_scores = np.maximum.reduceat(scores, starts)
            tied = np.flatnonzero(scores == np.repeat(max_scores, lengths))
            selected = tied[np.searchsorted(tied, starts)][max_scores > 0]
            yield cells[selected], scores[selected], np.full(
                len(selected), rank, np.int32
            )
            scores[selected] = 0

    def _scores(
        self, clients: np.ndarray, offers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cell indices in ascending order and the total link strength for each."""
        counts = self._counts[offers]
        num_partners = len(self._partners)
        links = np.repeat(self._ends[offers] - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        cells = np.repeat(clients * num_partners, counts) + self._targets[links]
        start = clients[0] * num_partners
        end = (clients[-1] + 1) * num_partners
        if end - start <= _DENSE_SCORES_PER_LINK * len(links):
            cells, score_indices = np.arange(start, end), cells - start
        else:
            cells, score_indices = np.unique(cells, return_inverse=True)
        scores = np.zeros(len(cells), np.int64)
        # An unpickled array has its own dtype copy, which makes `add.at` much slower without a view.
        np.add.at(scores, score_indices, self._strengths[links].view(np.int64))
        return cells, scores
