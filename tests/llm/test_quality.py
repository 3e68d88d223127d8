import pytest
from pyspark.sql import functions as F

from starload.llm.quality import (
    drop_low_quality,
    host_and_path,
    score_quality,
    train_quality_model,
)
from starload.llm.queries import read_table
from starload.llm.training import labelled_sample
from tests.builders import collect_multiset, make_df
from tests.comparison import sample_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)

LABELS = "doc_id bigint, quality int"


class StubLogOddsClassifier:
    """Stub classifier that parses each text as its log odds."""

    good_share = 0.5

    def log_odds(self, text_column: str):
        return F.col(text_column).cast("double")


def get_first_page_scores(spark, sites: dict[str, list[float]]) -> dict:
    """Return the score row for the first page of each synthetic site."""
    pages = [
        (url, log_odds)
        for url, site_log_odds in sites.items()
        for log_odds in site_log_odds
    ]
    docs = [
        (doc_id, f"https://{url}/{doc_id}", str(log_odds))
        for doc_id, (url, log_odds) in enumerate(pages)
    ]
    docs = make_df(spark, "doc_id bigint, url string, text string", docs)
    scores = score_quality(
        docs, StubLogOddsClassifier(), *host_and_path("url")
    ).collect()
    return {pages[row.doc_id][0]: row for row in sorted(scores, reverse=True)}


def test_classifies_held_out_documents_by_quality(spark):
    docs, labels = (
        read_table(spark, sample_folder("sf0.1"), t) for t in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id % 2 = 0"), max_rows=1_000)
    scores = score_quality(docs, model, "source", "lang")
    counts = collect_multiset(
        scores.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "keep"
    )
    assert counts[1, False] <= 0.003 * counts[1, True]
    assert counts[0, True] <= 0.02 * counts[0, False]


def test_uncertain_page_uses_path_then_host_then_corpus_prior(spark, as_if_large):
    high_quality = [0, *[9] * 30]
    low_quality = [0, *[-9] * 30]
    sites = {
        f"good{n}.example/{path}": high_quality for n in range(5) for path in "abc"
    }
    sites |= {
        f"junk{n}.example/{path}": low_quality for n in range(3) for path in "abc"
    }
    sites |= {
        "good0.example/spam": low_quality,
        "WWW.junk0.example/new": [0],
        "lone.example/a": [0],
    }
    scores = get_first_page_scores(
        spark, sites | {"junk1.example/gem": [9, *low_quality]}
    )
    assert scores["good0.example/a"].score > 0.9
    assert scores["good0.example/spam"].score < 0.3
    assert (
        scores["junk0.example/a"].score <= scores["WWW.junk0.example/new"].score < 0.1
    )
    assert scores["lone.example/a"].site_prior == pytest.approx(15 / 26, abs=0.02)
    assert scores["junk1.example/gem"].keep


def test_site_priors_shrink_to_corpus_mean_when_differences_are_noise(spark):
    sites = {
        f"s{n}.example/a": [0, *[9] * (4 + n % 2), *[-9] * (5 - n % 2)]
        for n in range(20)
    }
    priors = [row.site_prior for row in get_first_page_scores(spark, sites).values()]
    assert priors == pytest.approx([0.5] * 20, abs=0.001)


def test_labelled_sample_respects_limit_and_skips_null_or_conflicting_labels(spark):
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (6, 1)]
    tables = make_edge_case_documents(spark), make_df(spark, LABELS, labels)
    sample = labelled_sample(*tables, "quality", 9, "doc_id", "text")
    assert collect_multiset(sample, "label") == collect_multiset(zip([1, 0, 1]))
    assert labelled_sample(*tables, "quality", 2, "doc_id", "text").count() == 2


def test_model_without_labels_rejects_only_blank_texts(spark):
    docs = make_edge_case_documents(spark)
    model = train_quality_model(docs, make_df(spark, LABELS, []))
    expected = [
        (doc_id, 0.0 if doc_id in (1, 2, 3) else 0.5) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert collect_multiset(
        score_quality(docs, model, "source", "lang"), "doc_id", "score"
    ) == collect_multiset(expected)
    filtered_df = drop_low_quality(docs, model, "source", "lang")
    assert collect_multiset(filtered_df, "doc_id", "text") == collect_multiset(
        EDGE_CASE_ROWS[3:]
    )
    assert_columns_preserved(filtered_df)


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, make_df(spark, LABELS, [(1, 1)]))
    assert score_quality(empty_df, model, "text", "text").collect() == []
