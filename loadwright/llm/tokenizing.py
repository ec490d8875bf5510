"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import string
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadwright.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from loadwright.llm.documents import select_document_texts
from loadwright.llm.runtime import ship_library
from loadwright.llm.words import WHITE_SPACE, batches_by_size

# Capacity of the LRU word cache. A full cache uses about 60 MB per Python worker.
REMEMBERED_WORDS = 1_500_000
_INPUT_BATCH_BYTES = 32 << 20
_OUTPUT_BATCH_BYTES = 1 << 20
_WORDS_PER_CALL = 512
# Varied sample words, used to check whether token ids depend on the whitespace between words.
_PROBE_WORDS = (
    "It's",
    "42",
    "naïve,",
    "(Straße)",
    "x",
    "\u0301a",
    "'s",
    "--",
    "日本",
    "of",
    "the",
)
# A plain word is Latin-1 letters (unchanged by normalisation) plus optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "!#$%&)*,.:;?"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize into one row per piece: `doc_id`, `piece` (0-based), `start`, `length` and `ids`.

    Each document is encoded with the given `tokenizers` file and terminated with `end_id`. Token
    ids are stored as little-endian uint32. Only documents longer than `max_tokens` are split. Null
    or empty text produces just `end_id`. Rows with a null `doc_id` are dropped, the rest are
    deduplicated by id, and other columns are ignored. The tokenizer file is read on the driver.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    spark = documents.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    tokenize_partition = partial(_tokenize_batches, definition, end_id, max_tokens)
    texts = select_document_texts(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    If the tokenizer ignores whitespace, words can be encoded independently. Most words in a corpus
    repeat, so caching them is several times faster. If it is also case-insensitive and splits off
    punctuation, "Word," reuses the ids of "word" and ",". Each optimisation is enabled only if it
    matches the tokenizer's own output on a set of probe strings.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        per_word_ids = list(chain.from_iterable(map(self._ids, _PROBE_WORDS)))
        self.ignores_white_space = all(
            self._ids(separator.join(["", *_PROBE_WORDS, ""])) == per_word_ids
            for separator in WHITE_SPACE
        )
        self.folds_plain_words = self.ignores_white_space and self._prepare_for_stems()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode `texts` in chunks, yielding each chunk's slice, token ids and per-text offsets."""
        if not self.ignores_white_space:
            for chunk in batches_by_size(texts, _OUTPUT_BATCH_BYTES):
                ids, lengths = self._one_by_one(texts[chunk].to_pylist())
                yield chunk, ids, lengths_to_offsets(lengths)
            return
        words = pc.ascii_split_whitespace(texts)
        word_bounds = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        # Arrow would otherwise retain each phase's large buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids_by_word = self._ids_of_words(words.dictionary.cast(pa.string()))
        pa.default_memory_pool().release_unused()
        for chunk in batches_by_size(texts, _OUTPUT_BATCH_BYTES):
            bounds = word_bounds[chunk.start : chunk.stop + 1]
            ids = ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
            yield chunk, ids.flatten().to_numpy(), ids.offsets.to_numpy()[
                bounds - bounds[0]
            ]

    def _prepare_for_stems(self) -> bool:
        """Set up batch encoding of stems and return whether the tokenizer supports it.

        Lowercase stems need no normaliser, and end-of-word tokens mark the boundaries between them.
        """
        tokenizer = self._tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not suffix or any(
            not content.strip(_LETTERS + _PUNCTUATION) for content in added_tokens
        ):
            return False
        self._stem_tokenizer = Tokenizer(tokenizer.model)
        self._stem_tokenizer.pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        probes = zip(
            (f"{letter}a{letter}" for letter in _LETTERS),
            cycle(["", _PUNCTUATION, *_PUNCTUATION]),
        )
        return all(
            self._ids(stem + punctuation)
            == [*self._stems([stem.lower()])[0], *self._ids(punctuation)]
            for stem, punctuation in probes
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if not self.folds_plain_words:
            return self._recall(words)
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._recall(parts.dictionary).take(interleaved_indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up distinct `words` in the cache, encode misses and mark all as recently used."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        source_indices = np.full(len(words), -1)
        source_indices[word_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(source_indices < 0)
        is_stem = pc.match_substring_regex(
            words.take(misses), f"^[{_LETTERS.lower()}]+$"
        )
        is_stem = is_stem.to_numpy(zero_copy_only=False) & self.folds_plain_words
        source_indices[np.concatenate([misses[is_stem], misses[~is_stem]])] = len(
            word_indices
        ) + np.arange(len(misses))
        encoded = pa.concat_arrays(
            [
                self._known_ids,
                *_encode_in_batches(self._stems, words.take(misses[is_stem])),
                *_encode_in_batches(self._one_by_one, words.take(misses[~is_stem])),
            ]
        )

        retained_indices = np.flatnonzero(~is_hit)[
            : max(REMEMBERED_WORDS - len(words), 0)
        ]
        self._known_words = pa.concat_arrays(
            [words, self._known_words.take(retained_indices)]
        )
        self._known_ids = encoded.take(
            np.concatenate([source_indices, retained_indices])
        )
        return self._known_ids[: len(words)]

    def _stems(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        [encoding] = self._stem_tokenizer.encode_batch_fast([" ".join(stems)])
        ids = np.array(encoding.ids, np.uint32)
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (ids, lengths) if len(lengths) == len(stems) else self._one_by_one(stems)

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text), np.uint32) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_in_batches(encode: Callable, words: pa.Array) -> Iterator[pa.ListArray]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        ids, lengths = encode(words[start : start + _WORDS_PER_CALL].to_pylist())
        yield pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: Broadcast) -> CachingEncoder:
    """Return this Python worker's encoder, so that tasks of the same job share its word cache."""
    return CachingEncoder(definition.value)


def _tokenize_batches(
    definition: Broadcast,
    end_id: int,
    max_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _get_cached_encoder(definition)
    for batch in batches:
        for input_chunk in batches_by_size(batch["text"], _INPUT_BATCH_BYTES):
            doc_ids = batch["doc_id"].to_numpy()[input_chunk]
            for chunk, ids, bounds in encoder.encode(batch["text"][input_chunk]):
                ids_with_eos = np.insert(ids, bounds[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _cut(
                    doc_ids[chunk],
                    ids_with_eos,
                    np.diff(bounds) + np.int64(1),
                    max_tokens,
                )
    pa.default_memory_pool().release_unused()


def _cut(
    doc_ids: np.ndarray, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(
        np.repeat(n_tokens, n_pieces) - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, n_pieces),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": to_binary(ids, lengths_to_offsets(lengths)),
        }
    )
