"""Document quality classifier: a byte-level CNN trained on a labelled sample of bounded size.

The model has only a few thousand weights and is serialized in the task closure. Scoring reads each
text in full, uses no other columns, and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm import byte_cnn
from loadwright.llm.arrays import lengths_to_offsets, from_binary, to_binary
from loadwright.llm.byte_cnn import CHUNK, ByteCNN, chunk_texts
from loadwright.llm.documents import (
    select_document_texts,
    deterministic_sample,
    text_or_empty,
)
from loadwright.llm.runtime import ship_library
from loadwright.llm.words import batches_by_size

MIN_SCORE = 0.7
ROWS_PER_LABEL = 2000
CHUNKS_PER_ROW = 32
_BATCH_BYTES = 1 << 20
# Log-odds assigned to the observed class when the sample contains only one class.
_CERTAIN_LOG_ODDS = 10.0


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    chunks_per_row: int = CHUNKS_PER_ROW,
    steps: int = byte_cnn.TRAINING_STEPS,
    seed: int = 0,
) -> ByteCNN:
    """Train a classifier from `labels`, with columns `doc_id` and `quality` (1 = good, 0 = bad).

    Samples at most `rows_per_label` documents per label and `chunks_per_row` chunks spread across
    each text (25 MB by default). Null labels are ignored. Multiple labels for a document are
    resolved by majority vote, with ties counted as good. With no negative examples, every text
    scores near 1; with only negatives, near 0. The result does not depend on row order or
    partitioning.
    """
    ship_library(documents.sparkSession)
    texts = select_document_texts(documents)
    majority_label = (
        (F.avg(F.col("quality").cast("int")) >= 0.5).cast("int").alias("label")
    )
    doc_labels = (
        labels.groupBy("doc_id").agg(majority_label).join(texts, "doc_id", "left_semi")
    )
    negatives, positives = (
        deterministic_sample(doc_labels.filter(F.col("label") == label), rows_per_label)
        for label in (0, 1)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, counts = chunk_texts(batch["text"], chunks_per_row)
            packed = to_binary(chunks.ravel(), lengths_to_offsets(counts * CHUNK))
            yield batch.select(["doc_id", "label"]).append_column("chunks", packed)

    sampled_texts = texts.join(F.broadcast(negatives.unionByName(positives)), "doc_id")
    sample = sampled_texts.mapInArrow(
        chunk_batches, "doc_id long, label int, chunks binary"
    ).toArrow()
    sample = sample.sort_by("doc_id")
    is_positive = sample["label"].to_numpy()
    if is_positive.all() or not is_positive.any():
        log_odds = _CERTAIN_LOG_ODDS if is_positive.all() else -_CERTAIN_LOG_ODDS
        return ByteCNN.untrained(np.random.default_rng(seed), log_odds)
    symbols, offsets = from_binary(sample["chunks"], np.uint16)
    return byte_cnn.fit(
        symbols.reshape(-1, CHUNK), np.diff(offsets) // CHUNK, is_positive, steps, seed
    )


def with_quality_score(documents: DataFrame, model: ByteCNN) -> DataFrame:
    """Add a quality `score` between 0 and 1, replacing any existing column of that name.

    Null texts are scored as empty strings. All rows and other columns are preserved.
    """
    return documents.withColumn("score", _quality_score(documents, model))


def drop_low_quality(
    documents: DataFrame, model: ByteCNN, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns."""
    return documents.filter(_quality_score(documents, model) >= min_score)


def _quality_score(documents: DataFrame, model: ByteCNN) -> Column:
    ship_library(documents.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in batches_by_size(texts, _BATCH_BYTES):
            scores[batch_slice] = model.probabilities(texts[batch_slice])
        return pa.array(scores)

    return score(text_or_empty())
