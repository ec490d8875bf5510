"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve their input columns.

Null text is treated as empty. From the second stage on, rows with a null id are dropped and rows
with the same id are treated as one document. Every stage accepts empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loadwright.llm.decontamination import drop_contaminated
from loadwright.llm.exact_dedup import drop_exact_duplicates
from loadwright.llm.near_dedup import drop_near_duplicates
from loadwright.llm.packing import pack
from loadwright.llm.quality import drop_low_quality
from loadwright.llm.queries import (
    train_quality_model,
    read_corpus_table,
    tokenize_with_checksums,
)
from loadwright.llm.runtime import Steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (75% shingle overlap)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack(tokenize_with_checksums(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with Steps(spark) as steps:
        for _, stage in filter_stages:
            docs = steps.temporary(stage(spark, docs, sf_dir))
        return steps.lasting(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds the corpus tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), options.folder).write.parquet(
        options.output
    )
