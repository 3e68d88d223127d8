import pytest

import corpus_pipeline
from starload.llm.queries import read_table
from starload.sources.scratch import materialize
from tests.builders import collect_multiset
from tests.comparison import sample_folder
from tests.llm.corpora import assert_columns_preserved, make_edge_case_documents
from tests.llm.test_near_dedup import brute_force


def test_each_stage_consumes_previous_stage_output(spark, monkeypatch):
    folder = sample_folder("sf0.001")
    stage_outputs = []

    def materialize_spy(docs):
        materialized_df = materialize(docs)
        assert materialized_df.dtypes == read_table(spark, folder, "documents").dtypes
        stage_outputs.append(
            dict(sorted(materialized_df.select("doc_id", "text").collect()))
        )
        assert len(stage_outputs[-1]) == materialized_df.count()
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    pieces = corpus_pipeline.run(spark, folder)
    filtered, exact_deduped, near_deduped, mixed = stage_outputs

    labels = read_table(spark, folder, "labels").collect()
    assert all((row.doc_id in filtered) == bool(row.quality) for row in labels)
    normalized = [
        sorted("".join(text.split()) for text in output.values())
        for output in (filtered, exact_deduped)
    ]
    assert sorted(set(normalized[0])) == normalized[1] != normalized[0]
    clusters = brute_force(list(exact_deduped.values()))
    assert set(near_deduped) == {
        list(exact_deduped)[first_index] for first_index in clusters.values()
    }
    assert mixed.items() < near_deduped.items()
    assert {doc_id for doc_id, in collect_multiset(pieces, "doc_id")} == set(mixed)


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_all_stages_handle_edge_case_and_empty_input(spark, tmp_path, rows):
    empty_labels = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    empty_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_edge_case_documents(spark).filter(str(rows == "odd"))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
    assert pack(spark, docs, str(tmp_path)).filter("start = 0").count() == docs.count()
    if rows == "odd":
        assert_columns_preserved(docs)
