"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Questions, answers and documents use the same normalisation: A-Z is lower-cased, and
non-alphanumeric ASCII characters are word delimiters. The automaton indexes every sliding window
of words in the benchmark items, so a single scan of a text finds all matches. Matches are mapped
back to offsets in the original text. The documents are not shuffled.
"""

import string
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    lengths_to_offsets,
    find_marked_runs,
    offsets_to_segment_ids,
    concat_ranges,
)
from loadwright.llm.automaton import UNKNOWN, Automaton
from loadwright.llm.documents import text_or_empty
from loadwright.llm.runtime import Steps
from loadwright.llm.words import (
    Words,
    batches_by_size,
    code_point_offsets,
    build_translation_table,
)

WINDOW_WORDS = 10
# An automaton built from this many bytes of prose uses about 100 MB in each Python worker.
AUTOMATON_BYTES = 4_000_000
_BATCH_BYTES = 2 << 20

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALISATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if byte not in _ALPHANUMERIC)
)
_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)
_OVERLAP_DDL = (
    "struct<n_words: long, "
    "passages: array<struct<first_word: long, end_word: long, start: long, end: long>>, "
    "item_ids: array<string>>"
)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column with each row's `n_words`, matched `passages` and benchmark `item_ids`.

    The benchmark must have an `item_id` and `text_columns`, such as a question and an answer. A
    benchmark text shorter than `window_words` words is a single window; one with no words matches
    nothing. A passage is a maximal run of matched words, given as word indices and code point
    offsets, both end-exclusive. Item ids are sorted as strings, with null treated as the empty
    string. Null and empty texts have no words. All input rows and columns are preserved, except
    that an existing column named by `output` is overwritten.

    A benchmark larger than `automaton_bytes` is split into chunks of about that size, and the
    documents are scanned once per chunk.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    texts = F.explode(F.array(*map(text_or_empty, text_columns)))
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), texts.alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    n_chunks = ceil((n_bytes or 1) / automaton_bytes)
    chunk_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))

    result = documents.withColumn(output, F.lit(None).cast(_OVERLAP_DDL))
    with Steps(spark) as steps:
        for chunk_id in range(n_chunks):
            chunk_items = items.filter(chunk_id_col == chunk_id).toArrow()
            matcher = spark.sparkContext.broadcast(
                WindowMatcher(chunk_items, window_words)
            )
            result = result.withColumn(
                output, _scan_for_overlaps(matcher, F.col(output))
            )
            # Materialise between scans so that a task does not load every automaton at once.
            if chunk_id < n_chunks - 1:
                result = (
                    steps.temporary(result)
                    if chunk_id < n_chunks - 2
                    else steps.lasting(result)
                )
    return result


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows in which `find_overlaps` finds no passage, preserving all columns."""
    packed_rows = documents.select(F.struct("*").alias("row"), "text")
    overlaps = find_overlaps(packed_rows, benchmark, **options)
    return overlaps.filter(F.size("overlap.passages") == 0).select("row.*")


class WindowMatcher:
    """Matches benchmark windows with an automaton over dictionary-encoded (not hashed) words."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(items["text"], _NORMALISATION_TABLE)
        encoded = words.spellings().dictionary_encode()
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        item_indices = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        starts = concat_ranges(words.bounds[:-1], n_windows)
        lengths = n_words.clip(max=window_words)
        self._automaton = Automaton(
            encoded.indices.to_numpy(), starts, lengths[item_indices]
        )
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"]
        order = np.argsort(self._automaton.finals)
        self._finals = self._automaton.finals[order]
        self._holders = item_indices[order]
        self._window_lengths = lengths

    def overlaps(
        self, texts: pa.Array, prev_overlaps: pa.StructArray
    ) -> pa.StructArray:
        """Return each text's benchmark overlaps, merged with the results of previous scans."""
        words = Words.of(texts, _NORMALISATION_TABLE)
        symbols = pc.index_in(words.spellings(), self._vocabulary).fill_null(UNKNOWN)
        last_positions, final_states = self._automaton.matches(symbols.to_numpy())
        windows = np.searchsorted(self._finals, final_states)
        starts = last_positions + 1 - self._window_lengths[self._holders[windows]]
        text_indices = np.searchsorted(words.bounds, last_positions, "right") - 1
        within_text = starts >= words.bounds[text_indices]
        _, passages, item_ids = prev_overlaps.flatten()
        fields = [
            pa.array(np.diff(words.bounds)),
            _merge_passages(
                words, starts[within_text], last_positions[within_text] + 1, passages
            ),
            self._items(text_indices[within_text], windows[within_text], item_ids),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_OVERLAP_TYPE))

    def _items(
        self, text_indices: np.ndarray, windows: np.ndarray, prev_ids: pa.Array
    ) -> pa.ListArray:
        """Merge each text's previous item ids with those of all items containing a matched window."""
        text_indices, windows = np.divmod(
            np.unique(text_indices << 32 | windows), 1 << 32
        )
        n_items = (
            np.searchsorted(self._finals, self._finals[windows], "right") - windows
        )
        pairs = (
            np.repeat(text_indices, n_items) << 32
            | self._holders[concat_ranges(windows, n_items)]
        )
        text_indices, item_indices = np.divmod(np.unique(pairs), 1 << 32)
        ids_by_text = [set(ids or ()) for ids in prev_ids.to_pylist()]
        for text_index, item_id in zip(
            text_indices, self._item_ids.take(item_indices).to_pylist(), strict=True
        ):
            ids_by_text[text_index].add(item_id)
        return pa.array(list(map(sorted, ids_by_text)), pa.list_(pa.string()))


def _merge_passages(
    words: Words, starts: np.ndarray, ends: np.ndarray, prev_passages: pa.Array
) -> pa.ListArray:
    """Merge new word spans with each text's previous passages into maximal contiguous runs."""
    prev_spans = prev_passages.flatten()
    text_starts = words.bounds[pc.list_parent_indices(prev_passages).to_numpy()]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.append(starts, text_starts + prev_spans.field("first_word").to_numpy()),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.append(ends, text_starts + prev_spans.field("end_word").to_numpy()),
        -1,
    )
    starts, ends = find_marked_runs(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    byte_offsets = np.stack([words.starts[starts], words.ends[ends - 1]])
    fields = [
        *(np.stack([starts, ends]) - words.bounds[text_indices]),
        *code_point_offsets(words.data, words.text_bounds[text_indices], byte_offsets),
    ]
    passages = pa.StructArray.from_arrays(fields, fields=list(_PASSAGE_TYPE))
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), passages)


def _scan_for_overlaps(matcher: Broadcast, overlap_col: Column) -> Column:
    @F.arrow_udf(_OVERLAP_DDL)
    def scan(texts: pa.Array, prev_overlaps: pa.Array) -> pa.Array:
        batches = batches_by_size(texts, _BATCH_BYTES)
        overlaps = [
            matcher.value.overlaps(texts[batch], prev_overlaps[batch])
            for batch in batches
        ]
        return pa.chunked_array(overlaps, _OVERLAP_TYPE).combine_chunks()

    return scan(text_or_empty(), overlap_col)
