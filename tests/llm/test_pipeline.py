from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadwright.llm import queries
from loadwright.sources.dataset import table_path
from tests.llm.corpora import documents, make_edge_case_rows, read_stored_rows
from tests.support import bag


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_folder):
    folder = str(tmp_path_factory.mktemp("no_documents"))
    for table_name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(table_path(small_folder, table_name))
        pq.write_table(schema.empty_table(), table_path(folder, table_name))
    return folder


def test_each_stage_drops_its_injected_row_and_keeps_clean_rows(
    spark, workspace, exported_folder
):
    texts = dict(read_stored_rows(exported_folder))
    high_quality_texts = [
        texts[doc_id]
        for doc_id, quality in read_stored_rows(
            exported_folder, "labels", ("doc_id", "quality")
        )
        if quality
    ]
    # Reversing word order preserves surface features without duplicating a document or matching the benchmark.
    clean_texts = list(
        {
            t[-60:]: " ".join(t.split()[::-1])
            for t in high_quality_texts
            if len(t) > 3000
        }.values()
    )[:8]
    [(passage,), *_] = read_stored_rows(exported_folder, "benchmark", ("text",))
    # The first text is deliberately corrupted to resemble documents labeled as low quality.
    injected_rows = {
        "quality": (101, clean_texts[0].upper().replace(" ", "!! ")),
        "exact_dedup": (102, clean_texts[1].replace(" ", "\n", 5)),
        "near_dedup": (103, f"{clean_texts[2]} And one more."),
        "decontamination": (104, f"{clean_texts[3][:600]} {passage}"),
    }
    docs_df = documents(spark, [*enumerate(clean_texts), *injected_rows.values()])
    columns = docs_df.columns
    expected_ids = bag(docs_df, "doc_id")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, exported_folder).write.parquet(workspace.path(name))
        docs_df = spark.read.parquet(workspace.path(name))
        del expected_ids[injected_rows[name][0]]
        assert (docs_df.columns, bag(docs_df, "doc_id")) == (columns, expected_ids)
    assert set(bag(pack_stage(spark, docs_df, exported_folder), "doc_id")) == set(
        range(len(clean_texts))
    )


def test_all_stages_handle_edge_case_rows(spark, small_folder):
    docs_df = documents(spark, make_edge_case_rows())
    with ThreadPoolExecutor(5) as pool:
        quality_ids, exact_dedup_ids, near_dedup_ids, uncontaminated_ids, packed_ids = (
            pool.map(
                lambda stage: bag(stage[1](spark, docs_df, small_folder), "doc_id"),
                corpus_pipeline.STAGES,
            )
        )
    input_ids = bag(docs_df, "doc_id")
    non_null_ids = set(input_ids) - {None}
    assert quality_ids <= input_ids == uncontaminated_ids
    assert exact_dedup_ids == dict.fromkeys(
        non_null_ids - {9000, 9001, 9008, 2**63 - 1}, 1
    )
    assert near_dedup_ids == dict.fromkeys(non_null_ids - {9007, 9014, 2**63 - 1}, 1)
    assert set(packed_ids) == non_null_ids


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    jobs = [
        corpus_pipeline.run,
        queries.exact_duplicate_groups,
        queries.near_duplicate_components,
        queries.language_model_scores,
        queries.packed_pieces,
        queries.secret_spans,
        queries.benchmark_overlaps,
        queries.balanced_shards,
        queries.quality_scores,
        queries.repeated_passages,
    ]
    with ThreadPoolExecutor(5) as pool:
        assert not any(pool.map(lambda job: job(spark, empty_corpus).collect(), jobs))
