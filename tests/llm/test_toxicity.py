import pyarrow as pa
import pytest

from starload.llm import toxicity
from starload.llm.queries import read_table, toxicity_scores
from starload.llm.toxicity import build_ngram_bags, score_toxicity, train_toxicity_model
from tests.builders import collect_multiset, make_df, collect_dict
from tests.comparison import sample_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)

LABELS = "doc_id bigint, toxic int"
# This sentence and the insults appended to it are synthetic test data.
NON_TOXIC_TEXT = "the hand of the one that was with this and the other for it is on the end as it was"


@pytest.fixture(scope="module")
def model(spark):
    tables = [
        read_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    ]
    return train_toxicity_model(*tables, max_bytes=4 << 20)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    folder = sample_folder("sf0.01")
    scores = toxicity_scores(spark, folder)
    labels = read_table(spark, folder, "labels")
    counts = collect_multiset(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert counts[1, 0] + counts[0, 1] <= 0.2 * counts[1, 1]

    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "toxic ^ int(held_out) AS toxic"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    repartitioned_docs = read_table(spark, folder, "documents").repartition(3)
    repartitioned_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = toxicity_scores(spark, str(tmp_path))
    assert collect_dict(rerun_scores, "doc_id", "score") == pytest.approx(
        collect_dict(scores, "doc_id", "score")
    )


def test_unseen_misspelled_insults_score_high(model):
    insults = ["", "idiooot stuupid", "PATHETICK, diisgusting!", "worthle55 moronic"]
    clean_score, *toxic_scores = model.scores(
        pa.array([f"{NON_TOXIC_TEXT} {insult}" for insult in insults])
    ).to_pylist()
    assert clean_score < 0.05 and min(toxic_scores) > 0.9


def test_detects_toxic_passage_at_end_of_long_text(model):
    long_text = f"{NON_TOXIC_TEXT}\n" * 2_000
    clean_score, toxic_score = model.scores(
        pa.array([long_text, long_text + "stupid idiot " * 6])
    ).to_pylist()
    assert clean_score < 0.05 and toxic_score > 0.9


def test_ngrams_are_counted_once_across_block_boundaries(model, monkeypatch):
    texts = pa.array(["", f"{NON_TOXIC_TEXT} idiot " * 9, "x"])
    expected = build_ngram_bags(texts, model.buckets).average(model.vectors)
    monkeypatch.setattr(toxicity, "BLOCK", 7)
    assert build_ngram_bags(texts, model.buckets).average(
        model.vectors
    ) == pytest.approx(expected)


def test_scores_all_edge_case_rows(spark, model):
    scored_df = score_toxicity(make_edge_case_documents(spark), model)
    assert collect_multiset(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id", "text"
    ) == collect_multiset(EDGE_CASE_ROWS)
    assert scored_df.filter("doc_id BETWEEN 1 AND 3 AND score < 0.05").count() == 3
    assert_columns_preserved(scored_df, "score")
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (4, 0), (6, None)], 0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    model = train_toxicity_model(
        make_edge_case_documents(spark), make_df(spark, LABELS, labels)
    )
    scores = model.scores(pa.array(["", NON_TOXIC_TEXT])).to_pylist()
    assert scores == pytest.approx([score] * 2, abs=0.01)
