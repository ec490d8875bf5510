"""Shared input handling for operators that read a DataFrame of documents.

Null text is treated as empty. Operators that evaluate rows independently return every row. Those
that work across documents need unique ids, so they read their input through `deduplicate_by_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.bounded import MAX_METADATA_ROWS, broadcast_if_small


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept. Only the ids are shuffled to detect duplicates, and rows with unique ids are not
    shuffled unless more than `MAX_METADATA_ROWS` ids are duplicated.
    """
    valid_rows = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = valid_rows.groupBy("doc_id").count().filter(F.col("count") > 1)
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return valid_rows
    if n_duplicate_ids > MAX_METADATA_ROWS:
        return _get_max_row_per_id(valid_rows)
    ids = F.broadcast(duplicate_ids.select(F.col("doc_id").alias("repeated")))
    unique_rows, duplicate_rows = (
        valid_rows.join(ids, F.col("doc_id") == ids["repeated"], how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(_get_max_row_per_id(duplicate_rows))


def select_document_texts(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any extra columns, then deduplicate by id."""
    return deduplicate_by_id(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().alias("text"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
    )


def exclude_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate by id and drop the documents listed in `excluded_ids`, preserving all columns."""
    deduplicated = deduplicate_by_id(documents)
    ids = broadcast_if_small(excluded_ids.select(F.col("doc_id").alias("dropped")))
    return deduplicated.join(ids, deduplicated["doc_id"] == ids["dropped"], "left_anti")


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign a deterministic fold from the id's CRC32, so other tools can reproduce the split."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % n_folds


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows, independent of row order and partitioning. Ids must be unique."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def _get_max_row_per_id(df: DataFrame) -> DataFrame:
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(text_or_empty(), F.to_json(row)))
    return df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
