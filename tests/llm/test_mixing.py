from collections import defaultdict

from starload.llm.mixing import MixtureLevel, allocate_leaf_quotas, mix_sources
from starload.sources.scratch import store
from tests.builders import collect_multiset, make_df
from tests.comparison import assert_scalable_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def compute_quotas(
    spark, supplies: dict[str, int], levels: list[MixtureLevel], **kwargs
) -> dict[str, int]:
    """Return the quota for each leaf. Each character of a leaf's name is one path component."""
    rows = [(list(path), supply) for path, supply in supplies.items()]
    quotas_df = allocate_leaf_quotas(
        make_df(spark, "path array<string>, supply bigint", rows), levels, **kwargs
    )
    return {"".join(row.path): row.quota for row in quotas_df.collect()}


def test_shortfall_is_reallocated_to_siblings_before_parent_level(spark):
    levels = [
        MixtureLevel("domain"),
        MixtureLevel("language", {"e": 3}),
        MixtureLevel("source"),
    ]
    supplies = {"we1": 50, "we2": 900, "wf1": 900, "be1": 900}
    assert compute_quotas(spark, supplies, levels, budget=800) == {
        "we1": 50,
        "we2": 250,
        "wf1": 100,
        "be1": 400,
    }
    supplies |= {"we2": 100}
    assert compute_quotas(spark, supplies, levels, budget=800) == supplies | {
        "wf1": 250,
        "be1": 400,
    }
    supplies |= {"wf1": 10}
    assert compute_quotas(spark, supplies, levels, budget=800) == supplies | {
        "be1": 640
    }


def test_excess_budget_is_capped_at_max_epochs_and_skips_zero_weights(spark):
    levels = [MixtureLevel("source", {"c": 0})]
    quotas = compute_quotas(
        spark, {"a": 10, "b": 0, "c": 70}, levels, share=9, max_epochs=2.5
    )
    assert quotas == {"a": 25, "b": 0, "c": 0}


def test_leaf_quota_is_filled_by_full_epochs_then_shortest_prefix(spark, as_if_large):
    sources = ["hot"] * 7 + ["small", None, None]
    rows = [(i, "w " * (1 + i % 9), sources[i % 10]) for i in range(600)]
    documents_df = make_df(spark, "doc_id bigint, text string, source string", rows)
    levels = [MixtureLevel("source")]
    expected = []
    tokens_by_source = defaultdict(int)
    for row in (
        mix_sources(documents_df, levels, share=3, max_epochs=3)
        .sort("epoch", "draw")
        .collect()
    ):
        if tokens_by_source[row.source] < 800:
            tokens_by_source[row.source] += len(row.text.split())
            expected.append(row)
    mixture_df = mix_sources(
        documents_df.repartition(5), levels, budget=2_400, max_epochs=3
    )
    assert collect_multiset(mixture_df) == collect_multiset(expected)
    assert {row.source: row.epoch for row in expected} == {
        "hot": 0,
        None: 1,
        "small": 2,
    }
    assert_scalable_plan(mixture_df)
    reseeded_df = mix_sources(documents_df, levels, budget=2_400, max_epochs=3, seed=1)
    assert collect_multiset(reseeded_df, "doc_id") != collect_multiset(
        mixture_df, "doc_id"
    )


def test_mixes_edge_case_rows(spark):
    documents_df = make_edge_case_documents(spark)
    mixture_df = mix_sources(
        documents_df, [MixtureLevel("source")], share=2, max_epochs=2
    )
    assert collect_multiset(mixture_df, "doc_id", "text") == collect_multiset(
        EDGE_CASE_ROWS * 2
    )
    assert_columns_preserved(mixture_df, "tokens", "epoch", "draw")
    without_empty_leaves_df = mix_sources(
        documents_df, [MixtureLevel("source"), MixtureLevel("lang")]
    )
    assert collect_multiset(
        without_empty_leaves_df, "doc_id", "text"
    ) == collect_multiset(EDGE_CASE_ROWS[3:])


def test_manifest_matches_mixture_without_rereading_documents(spark, tmp_path):
    documents_df = store(make_edge_case_documents(spark), f"{tmp_path}/documents")
    levels = [MixtureLevel("source")]
    manifest_columns = ["doc_id", "source", "row"]
    mixture_df = mix_sources(documents_df, levels, share=1.5, max_epochs=2)
    manifest_df = mix_sources(
        documents_df, levels, share=1.5, max_epochs=2, columns=manifest_columns
    )
    assert manifest_df.columns == [*manifest_columns, "tokens", "epoch", "draw"]
    assert collect_multiset(manifest_df) == collect_multiset(
        mixture_df, *manifest_df.columns
    )
    assert set(documents_df.inputFiles()) <= set(mixture_df.inputFiles())
    assert set(documents_df.inputFiles()).isdisjoint(manifest_df.inputFiles())


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(documents(spark, []), [MixtureLevel("text")], budget=10).collect()
        == []
    )
