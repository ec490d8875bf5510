import pytest
from pyspark.sql import functions as F

from loadwright.llm.documents import deduplicate_by_id, text_or_empty
from tests.llm.corpora import (
    index_documents_by_id,
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize(("most_ids", "sets_repeats_aside"), [(2, True), (1, False)])
def test_deduplicates_by_id_with_or_without_anti_join(
    spark, monkeypatch, most_ids, sets_repeats_aside
):
    monkeypatch.setattr("loadwright.llm.documents.MAX_METADATA_ROWS", most_ids)
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "repeated", F.lit("extra")
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", text_or_empty())
    ) == list(index_documents_by_id(make_edge_case_rows()).items())
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert ("LeftAnti, BuildRight" in plan) == sets_repeats_aside
