"""Queries that run each operator on a corpus directory and summarize its output per document.

The directory contains `documents`, `labels` and `benchmark`, each as `<name>.parquet`. Texts, spans
and token ids are reduced to counts and digests, so that two runs can be compared row by row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm import quality, secret_scan
from loadwright.llm.byte_cnn import ByteCNN
from loadwright.llm.decontamination import find_overlaps
from loadwright.llm.documents import assign_fold, text_or_empty
from loadwright.llm.exact_dedup import find_exact_duplicates
from loadwright.llm.language_model import score_documents
from loadwright.llm.near_dedup import find_near_duplicates
from loadwright.llm.packing import SEQUENCE_TOKENS, pack
from loadwright.llm.sharding import assign_shards
from loadwright.llm.substring_dedup import remove_repeated_passages
from loadwright.llm.tokenizing import tokenize
from loadwright.sources.dataset import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 8
HELD_OUT_FOLD = 2
LANGUAGE_MODEL_FOLDS = 7
QUALITY_FOLDS = 4


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def train_quality_model(spark: SparkSession, sf_dir: str) -> ByteCNN:
    """Train the quality classifier on the corpus labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    train_labels = labels.filter(assign_fold("doc_id", QUALITY_FOLDS) != HELD_OUT_FOLD)
    return quality.train_classifier(read_corpus_table(spark, sf_dir), train_labels)


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into pieces with token id checksums. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize(documents, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the lowest id in its connected component of near duplicates."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six of seven folds."""
    is_train = assign_fold("doc_id", LANGUAGE_MODEL_FOLDS) != HELD_OUT_FOLD
    scored_corpus = score_documents(read_corpus_table(spark, sf_dir), is_train)
    return scored_corpus.scores.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scored_corpus.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack(tokenize_with_checksums(read_corpus_table(spark, sf_dir)).drop("ids"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return secret spans per document, with counts and a digest of full fixed-pattern matches."""
    documents = read_corpus_table(spark, sf_dir)
    model = secret_scan.RandomnessModel.train(
        secret_scan.build_training_strings(documents)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    return secret_scan.find_secrets(documents, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping word count and matched items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    n_matched_words = F.aggregate(
        "overlap.passages",
        F.lit(0).cast("long"),
        lambda acc, p: acc + p["end_word"] - p["first_word"],
    )
    return find_overlaps(read_corpus_table(spark, sf_dir), benchmark).select(
        "doc_id",
        "overlap.n_words",
        n_matched_words.alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.item_ids"), 256).alias("items_sha256"),
        (F.size("overlap.passages") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing by bytes."""
    checksum = F.crc32(text_or_empty().cast("binary"))
    return assign_shards(
        read_corpus_table(spark, sf_dir), SHARDS, text_crc32=checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    model = train_quality_model(spark, sf_dir)
    return quality.with_quality_score(read_corpus_table(spark, sf_dir), model).select(
        "doc_id",
        (assign_fold("doc_id", QUALITY_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return remove_repeated_passages(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
