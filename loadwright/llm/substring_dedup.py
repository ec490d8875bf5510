"""Removing passages that an earlier document already holds, with sharded suffix arrays.

A *window* is a string of `min_length` bytes inside one document. Suffix arrays find equal windows
only within a shard, so the shards are cut such that equal windows always meet:

1. A window's fingerprint is the least hash of its shorter substrings. Equal windows have equal
   fingerprints, and neighbouring windows mostly do, so there are ten times fewer of them to count.
2. A window whose fingerprint no other document has cannot repeat. Any other is tagged with one
   place in the corpus where its fingerprint occurs. A copied passage points to the same place all
   along, so it travels as one piece, to the shard that its tag decides.
3. Each shard builds its suffix array by induced sorting. Neighbouring suffixes whose common prefix
   spans a window are equal windows; all but those of the earliest document are removed.
4. A tag with too many pieces is dealt over several shards. The windows that each of these keeps
   go on to playoffs, spread by their own bytes, so no passage is too common.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadwright.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    changes,
    from_binary,
    find_marked_runs,
    mix,
    sliding_uint64,
    concat_ranges,
    find_run_boundaries,
    scale_hashes,
    to_binary,
)
from loadwright.llm.blocks import (
    DocumentBlocks,
    KeyCounts,
    KeyGroups,
    resolve_global_counts,
)
from loadwright.llm.documents import select_document_texts
from loadwright.llm.runtime import Steps, look_up, per_group
from loadwright.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from loadwright.session import get_shuffle_partitions

MIN_LENGTH = 50
SHARD_BYTES = 1 << 20
_MIN_BYTES = 1 << 15
_SHARDS_PER_TASK = 3
TEAMS_PER_PLAYOFF = 1 << 14
# Size of the document region that a tag identifies. Also caps the number of windows per piece.
_REGION_BYTES = 1 << 12
# Number of windows hashed per batch, chosen so the arrays fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_NO_DOCUMENT = np.iinfo(np.int64).max

_PIECE_SCHEMA = (
    "tag long, doc_id long, block long, start long, length long, bytes binary"
)
# Binary columns hold packed arrays. Rows with `block` set list byte ranges to remove from that
# block. Rows with `playoff` (a hash bucket) set list the earliest windows in a `team` (shard group).
_FINDINGS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("block", "playoff", "team"), pa.int64())
    | dict.fromkeys(("starts", "ends", "blocks", "doc_ids", "windows"), pa.binary())
)
_FINDINGS_SCHEMA = from_arrow_schema(_FINDINGS_ARROW_SCHEMA)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, the maximal `removed` byte ranges (ends exclusive) and the `kept`
    bytes. Ranges can split a multi-byte character, so `kept` may not be valid UTF-8. Windows are
    matched against the original input. Repeats within one document are preserved, as are null,
    empty and short texts. Rows with a null id are dropped, the rest are deduplicated by id, and
    other columns are ignored. `shard_bytes` limits task memory and does not affect the result.
    """
    if min_length < 8:
        raise ValueError("windows must have at least 8 bytes")
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    with Steps(documents.sparkSession) as steps:
        blocks = DocumentBlocks(select_document_texts(documents), steps.lasting)
        fingerprint_counts = blocks.tally(
            lambda block: _fingerprint_block(block, min_length).counts, np.uint32
        )
        extract = partial(_extract_shared_pieces, min_length, blocks.count_type)
        pieces = steps.temporary(
            blocks.apply(extract, steps.temporary(fingerprint_counts), _PIECE_SCHEMA)
        )

        n_bytes = pieces.agg(F.sum("length")).first()[0] or 1
        # Shrink shards until each task gets several, to balance the load on large clusters.
        shard_bytes = min(
            shard_bytes, max(n_bytes // (_SHARDS_PER_TASK * n_partitions), _MIN_BYTES)
        )
        n_shards = ceil(n_bytes / shard_bytes)
        shards = _assign_piece_shards(pieces, n_shards, shard_bytes, steps).groupBy(
            "shard"
        )
        search = partial(_search_shard, min_length, ceil(n_shards / _SHARDS_PER_TASK))
        findings = steps.temporary(per_group(shards, search, _FINDINGS_SCHEMA))
        removals = steps.lasting(
            _resolve_cross_shard_duplicates(findings, n_shards, min_length, steps)
        )
    return blocks.apply(_remove_spans, removals, _RESULT_SCHEMA)


class _FingerprintRuns(NamedTuple):
    """A block's runs of windows sharing a fingerprint, with their first and last window offsets."""

    data: np.ndarray
    doc_ids: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    regions: np.ndarray
    groups: KeyGroups
    counts: KeyCounts


def _fingerprint_block(block: pa.Table, min_length: int) -> _FingerprintRuns:
    data, bounds = from_binary(block["text"])
    n_windows = np.maximum(np.diff(bounds) - min_length + 1, 0)
    n_regions = -(-n_windows // _REGION_BYTES)
    text_indices = np.repeat(np.arange(len(block)), n_regions)
    offsets = _REGION_BYTES * concat_ranges(np.zeros_like(n_regions), n_regions)
    region_starts = bounds[text_indices] + offsets
    region_ends = bounds[text_indices] + np.minimum(
        offsets + _REGION_BYTES, n_windows[text_indices]
    )
    doc_ids = block["doc_id"].to_numpy()[text_indices]
    tags = mix(
        doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + offsets.view(np.uint64)
    ).astype(np.uint32)

    fingerprints = _window_fingerprints(data, min_length)
    is_run_start = changes(fingerprints)
    is_run_start[region_starts] = True
    firsts = np.flatnonzero(is_run_start)
    ends = np.append(firsts[1:], len(fingerprints))
    first_runs = np.searchsorted(firsts, region_starts)
    n_runs = np.searchsorted(firsts, region_ends) - first_runs
    valid_runs = concat_ranges(first_runs, n_runs)
    regions = np.repeat(np.arange(len(text_indices)), n_runs)
    firsts = firsts[valid_runs]
    lasts = np.minimum(ends[valid_runs], region_ends[regions]) - 1

    groups = KeyGroups(mix(fingerprints[firsts]))
    doc_ids = doc_ids[regions]
    in_multiple_docs = groups.reduce(np.minimum, doc_ids) != groups.reduce(
        np.maximum, doc_ids
    )
    counts = KeyCounts(
        groups.keys, 1 + in_multiple_docs, groups.reduce(np.minimum, tags[regions])
    )
    return _FingerprintRuns(data, doc_ids, firsts, lasts, regions, groups, counts)


def _window_fingerprints(data: np.ndarray, min_length: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is about two thirds of the window length."""
    ngram_length = max(8, min_length * 2 // 3 // 8 * 8)
    fingerprints = np.empty(max(len(data) - min_length + 1, 0), np.uint64)
    uint64_view = sliding_uint64(data)
    for start in range(0, len(fingerprints), _WINDOWS_PER_STEP):
        end = min(start + _WINDOWS_PER_STEP, len(fingerprints))
        hashes = mix(uint64_view[start : end + min_length - 8].copy())
        for shift in _doubling_shifts(8, ngram_length):
            hashes = (
                hashes[:-shift] * (GOLDEN_RATIO_64 + np.uint64(2 * shift))
                + hashes[shift:]
            )
        for shift in _doubling_shifts(1, min_length - ngram_length + 1):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
        fingerprints[start:end] = hashes
    return fingerprints


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from `width` to `target_width` positions."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts


def _extract_shared_pieces(
    min_length: int, count_type: np.dtype, block: pa.Table, tally: pa.Table
) -> pa.Table:
    runs = _fingerprint_block(block, min_length)
    global_counts = resolve_global_counts(runs.counts, tally, count_type)
    shared_runs = np.flatnonzero(runs.groups.spread(global_counts.counts > 1))
    tags = runs.groups.spread(global_counts.tags)[shared_runs]
    bounds = find_run_boundaries(
        tags, runs.regions[shared_runs], shared_runs - np.arange(len(shared_runs))
    )
    first_runs = shared_runs[bounds[:-1]]
    last_runs = shared_runs[bounds[1:] - 1]
    starts = runs.firsts[first_runs]
    lengths = runs.lasts[last_runs] + min_length - starts
    return pa.table(
        {
            "tag": tags[bounds[:-1]].astype(np.int64),
            "doc_id": runs.doc_ids[first_runs],
            "block": pa.repeat(block["doc_id"][0], len(starts)),
            "start": starts,
            "length": lengths,
            "bytes": to_binary(
                runs.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        }
    )


def _assign_piece_shards(
    pieces: DataFrame, n_shards: int, shard_bytes: int, steps: Steps
) -> DataFrame:
    """Assign each piece a `shard`, and set `is_split` if its tag is salted across several shards."""
    tag_splits = pieces.groupBy("tag").agg(
        F.ceil(F.sum("length") / shard_bytes).alias("splits")
    )
    pieces = look_up(
        pieces, steps.temporary(tag_splits.where(F.col("splits") > 1)), "tag", "left"
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("splits", F.lit(1)))
    shard = (F.pmod(F.xxhash64("tag"), F.lit(n_shards)) + salt) % n_shards
    return pieces.withColumns({"shard": shard, "is_split": F.col("splits").isNotNull()})


def _search_shard(min_length: int, n_playoffs: int, rows: pa.Table) -> pa.Table:
    data, bounds = from_binary(rows["bytes"])
    lengths = np.diff(bounds)
    doc_ids = rows["doc_id"].to_numpy()
    blocks = rows["block"].to_numpy()
    to_block_offset = rows["start"].to_numpy() - bounds[:-1]
    is_window = np.ones(len(data), bool)
    is_window[
        concat_ranges(bounds[1:] - min_length + 1, np.full(len(rows), min_length - 1))
    ] = False
    is_duplicate = _mark_duplicate_windows(
        data, np.repeat(doc_ids, lengths), is_window, min_length
    )

    starts, ends = find_marked_runs(is_duplicate, bounds)
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    shift = to_block_offset[piece_indices]
    removals = _build_removals_table(
        blocks[piece_indices], starts + shift, ends + shift + min_length - 1
    )

    candidate_starts = np.flatnonzero(
        is_window & ~is_duplicate & np.repeat(rows["is_split"].to_numpy(), lengths)
    )
    piece_indices = np.searchsorted(bounds, candidate_starts, "right") - 1
    uint64_view = sliding_uint64(data)
    hashes = np.zeros(len(candidate_starts), np.uint64)
    for offset in [*range(0, min_length - 8, 8), min_length - 8]:
        hashes = mix(hashes ^ uint64_view[candidate_starts + offset])
    candidates = _build_findings_table(
        rows["shard"][0].as_py(),
        "playoff",
        scale_hashes(hashes, n_playoffs),
        starts=candidate_starts + to_block_offset[piece_indices],
        blocks=blocks[piece_indices],
        doc_ids=doc_ids[piece_indices],
        windows=sliding_window_view(data, min_length)[candidate_starts]
        .view(f"V{min_length}")
        .ravel(),
    )
    return pa.concat_tables([removals, candidates])


def _mark_duplicate_windows(
    data: np.ndarray, doc_ids: np.ndarray, is_window: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in this shard under a smaller document id."""
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffixes) < min_length)[suffixes]
    )
    suffix_doc_ids = np.where(is_window, doc_ids, _NO_DOCUMENT)[suffixes]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(data)),
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffixes] = suffix_doc_ids > min_doc_ids
    return is_duplicate & is_window


def _resolve_cross_shard_duplicates(
    findings: DataFrame, n_groups: int, min_length: int, steps: Steps
) -> DataFrame:
    """Deduplicate candidate windows across shards with a tree reduction and return all removals."""
    removals = findings
    while n_groups > 1:
        n_groups = ceil(n_groups / TEAMS_PER_PLAYOFF)
        candidates = findings.where(F.col("playoff").isNotNull())
        merge_groups = candidates.withColumn("team", F.col("team") % n_groups).groupBy(
            "playoff", "team"
        )
        deduplicate = partial(_deduplicate_windows, min_length, n_groups == 1)
        findings = steps.temporary(
            per_group(merge_groups, deduplicate, _FINDINGS_SCHEMA)
        )
        removals = removals.union(findings)
    return removals.where(F.col("block").isNotNull()).select("block", "starts", "ends")


def _deduplicate_windows(min_length: int, is_final: bool, rows: pa.Table) -> pa.Table:
    """Emit removals for duplicate windows and pass the earliest copies to the next round, if any."""
    int_columns = ("starts", "blocks", "doc_ids")
    arrays = {name: from_binary(rows[name], np.int64)[0] for name in int_columns}
    starts, blocks, doc_ids = arrays.values()
    arrays["windows"], _ = from_binary(rows["windows"], f"V{min_length}")
    windows = to_binary(arrays["windows"], np.arange(len(starts) + 1))
    groups = KeyGroups(windows.dictionary_encode().indices.to_numpy())
    is_duplicate = doc_ids > groups.spread(groups.reduce(np.minimum, doc_ids))
    removals = _build_removals_table(
        blocks[is_duplicate], starts[is_duplicate], starts[is_duplicate] + min_length
    )
    if is_final:
        return removals
    deduplicated = {name: values[~is_duplicate] for name, values in arrays.items()}
    buckets = np.full(np.count_nonzero(~is_duplicate), rows["playoff"][0].as_py())
    candidates = _build_findings_table(
        rows["team"][0].as_py(), "playoff", buckets, **deduplicated
    )
    return pa.concat_tables([removals, candidates])


def _build_removals_table(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return _build_findings_table(None, "block", blocks, starts=starts, ends=ends)


def _build_findings_table(
    team: int | None, key: str, keys: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Group `arrays` by `keys` and return one row per key, with its values packed as binary."""
    order = np.argsort(keys)
    bounds = find_run_boundaries(keys[order])
    columns = {
        field.name: pa.nulls(len(bounds) - 1, field.type)
        for field in _FINDINGS_ARROW_SCHEMA
    }
    columns |= {"team": [team] * (len(bounds) - 1), key: keys[order[bounds[:-1]]]}
    columns |= {
        name: to_binary(values[order], bounds) for name, values in arrays.items()
    }
    return pa.table(columns, _FINDINGS_ARROW_SCHEMA)


def _remove_spans(block: pa.Table, removals: pa.Table) -> pa.Table:
    data, bounds = from_binary(block["text"])
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, from_binary(removals["starts"], np.int64)[0], 1)
    np.add.at(coverage_deltas, from_binary(removals["ends"], np.int64)[0], -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    starts, ends = find_marked_runs(is_removed, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": to_binary(
                data[~is_removed],
                bounds - lengths_to_offsets(ends - starts)[span_bounds],
            ),
        }
    )
