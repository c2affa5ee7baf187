"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import pytest

import corpus_pipeline
from hirelake.llm.corpus import read_corpus
from hirelake.llm.near_dedup import near_duplicates
from hirelake.runtime import materialize
from tests.llm.corpora import make_edge_case_documents
from tests.support import to_multiset, make_df


def test_each_stage_transforms_its_input(spark, data_dir):
    stage_dfs = [read_corpus(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        set(df.collect()) for df in stage_dfs[:-1]
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert raw > non_toxic > exact_deduped > near_deduped > mixed

    labels = {
        row.doc_id: row.toxic
        for row in read_corpus(spark, data_dir, "labels").collect()
    }
    assert sum(labels.get(row.doc_id, 0) for row in non_toxic) < 0.15 * sum(
        labels.values()
    )
    assert all(labels.get(row.doc_id, 1) for row in raw - non_toxic)
    assert len(exact_deduped) == len(
        {b"".join(row.text.encode().split()) for row in non_toxic}
    )
    assert to_multiset(
        near_duplicates(stage_dfs[2]).where("kept"), "doc_id"
    ) == to_multiset(stage_dfs[3], "doc_id")
    assert to_multiset(stage_dfs[5].where("piece = 0"), "doc_id") == to_multiset(
        stage_dfs[4], "doc_id"
    )


@pytest.mark.parametrize("rows", [0, 100])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    make_edge_case_documents(spark).limit(rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (rows == 0)
