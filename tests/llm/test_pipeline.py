"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from orderflow.llm.token_store import TokenStore
from orderflow.sources.literal import literal_df
from orderflow.sources.scratch import materialize
from tests.comparing import assert_rows_equal, to_tuples
from tests.events import broadcast_row_counts
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


@pytest.fixture
def benchmark(spark):
    return literal_df(
        spark, [(1, generate_text(18, "question"))], "item_id long, text string"
    )


def ids(df):
    return {doc_id for (doc_id,) in to_tuples(df.select("doc_id"))}


def test_each_stage_processes_previous_stage_output(spark, benchmark, folder_of):
    original = generate_text(300, "original")
    injected_rows = [
        (100, original, "books"),
        (101, " | ".join(words(80, "junk")), "web"),
        (102, original + " The end.", "web"),
        (103, f"{generate_text(90, 1)} {generate_text(18, 'question')}", "web"),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows() + injected_rows))
    data_dir = folder_of(benchmark=benchmark)
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert [
        ids(before) - ids(after) for before, after in zip(stage_dfs, stage_dfs[1:4])
    ] == [{0, 1, 2, 101}, {102}, {103}]
    assert stage_dfs[4].count() > stage_dfs[3].count() and set(
        to_tuples(stage_dfs[4])
    ) <= set(to_tuples(stage_dfs[3]))
    assert_rows_equal(stage_dfs[5].select("doc_id"), stage_dfs[4].select("doc_id"))


def test_empty_corpus_writes_empty_store_to_output_dir(
    spark, no_documents, benchmark, folder_of
):
    data_dir = folder_of(documents=no_documents, benchmark=benchmark)
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens").isEmpty()
    assert TokenStore(spark, f"{data_dir}/tokens").manifest().isEmpty()


def test_interrupted_job_resumes_and_rerun_of_completed_job_fails_fast(
    spark, benchmark, folder_of, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise ConnectionError("the process was lost")
            return docs.where(f"doc_id <> {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), corpus_pipeline.STAGES[-1]],
    )
    data_dir = folder_of(
        documents=documents(spark, ["one", "two", "three"]), benchmark=benchmark
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens", f"{data_dir}/work")
    assert ids(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens", f"{data_dir}/work")
    ) == {2}
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    assert started_stages == [0, 1, 1]


def test_deduplication_does_not_broadcast_retained_document_keys(spark, tmp_path):
    docs = documents(spark, [generate_text(40, seed) for seed in range(100)])
    deduplicated_df = corpus_pipeline.deduplicate(spark, docs, str(tmp_path))
    assert (
        broadcast_row_counts(
            spark, lambda: assert_rows_equal(deduplicated_df, docs), tmp_path
        )
        == []
    )
