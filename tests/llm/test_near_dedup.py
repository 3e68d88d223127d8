import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.bag_minhash import BagIndex, Bags
from starload.llm.isolation import find_isolated_nodes
from starload.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.builders import collect_multiset, make_df, collect_dict
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_words,
)


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force(texts: list[str]) -> dict[int, int]:
    class_ids, bags = list(range(len(texts))), [shingles(text) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        if class_ids[i] != class_ids[j] and similarity(bags[i], bags[j]) >= 0.8:
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return dict(enumerate(class_ids))


@pytest.fixture(scope="module")
def hard_corpus() -> list[str]:
    """Build a corpus of difficult near-duplicate cases.

    It contains a large cluster near the similarity threshold, a transitive chain, texts with shared
    boilerplate, and texts that differ only in shingle frequency.
    """
    rng = random.Random(1)
    base_words = generate_words(150, "base")
    chain_words = generate_words(300, "chain")

    def make_variant(variant_id: int) -> list[str]:
        edit_positions = rng.sample(range(len(base_words)), 1 + variant_id % 5)
        return [
            f"edit{variant_id}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        ]

    texts = [make_variant(variant_id) for variant_id in range(90)]
    texts += [chain_words[start : start + 104] for start in range(0, 190, 10)]
    texts += [
        generate_words(100, "notice") + generate_words(5 + i, i) for i in range(40)
    ]
    texts += [["la"] * count for count in (44, 54, 80, 400)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "counts", [([1] * 40, [1] * 30 + [0] * 10), ([9, 100, 3], [20, 70, 1])]
)
def test_signatures_estimate_weighted_jaccard_without_bias(counts):
    def make_bags(word_counts: list[int]) -> Bags:
        texts = [
            "".join(f"w{n}x{i} " * count for i, count in enumerate(word_counts))
            for n in range(500)
        ]
        return Bags(pa.array(texts), 1)

    left, right = map(make_bags, counts)
    exact_jaccard = np.min(counts, axis=0).sum() / np.max(counts, axis=0).sum()
    estimates = (left.signatures() == right.signatures()).mean(axis=1)
    assert left.similarities(right) == pytest.approx(exact_jaccard)
    assert estimates.mean() == pytest.approx(exact_jaccard, abs=0.006)
    assert estimates.var() == pytest.approx(
        exact_jaccard * (1 - exact_jaccard) / 160, rel=0.2
    )


def test_signature_is_independent_of_other_texts_in_batch(hard_corpus):
    texts = pa.array(["", "one", *hard_corpus])
    unbatched_signatures = [
        Bags(texts[i : i + 1], 5).signatures()[0] for i in range(len(texts))
    ]
    assert (Bags(texts, 5).signatures() == unbatched_signatures).all()


def test_index_returns_exact_similarities(hard_corpus):
    index = BagIndex(Bags(pa.array(hard_corpus), 5))
    bags = list(map(shingles, hard_corpus))
    for i in range(0, len(bags), 15):
        assert index.similarities(i).tolist() == [
            similarity(bags[i], other) for other in bags
        ]


def test_only_texts_over_20_percent_unique_are_isolated(spark):
    rows = [
        (n, n, " ".join(generate_words(84, "notice") + generate_words(n, n)))
        for n in range(10, 40)
    ]
    rows.append((99, 99, rows[-1][2] + " more"))
    texts_df = make_df(
        spark, "node bigint, label bigint, text string", rows
    ).repartition(3)
    isolated_nodes = {
        row.node for row in find_isolated_nodes(texts_df, 0, 5, 0.8).collect()
    }
    assert set(range(23, 39)) <= isolated_nodes <= set(range(21, 39))


@pytest.mark.parametrize("plans", ["small", "large"])
def test_classes_match_brute_force(spark, request, hard_corpus, plans):
    if plans == "large":
        request.getfixturevalue("as_if_large")
    expected = brute_force(hard_corpus)
    assert 20 < len(set(expected.values())) < len(hard_corpus) - 50
    classes_df = near_duplicate_classes(documents(spark, enumerate(hard_corpus)))
    assert collect_dict(classes_df, "doc_id", "class_id") == expected


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = [(i, " ".join(generate_words(104, i))) for i in range(200)]
    rows += [(200 + i, " ".join(generate_words(84 - i % 2, i))) for i in range(200)]
    class_ids = collect_dict(
        near_duplicate_classes(documents(spark, rows)), "doc_id", "class_id"
    )
    assert [class_ids[200 + i] for i in range(200)] == [
        i + 200 * (i % 2) for i in range(200)
    ]


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert collect_multiset(deduplicated_df, "doc_id") == collect_multiset(
        zip([1, 4, 4, None, -(2**63), 2**63 - 2, 5, 6])
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_lsh_band_size_is_derived_from_threshold():
    assert [SimilarityConfig(threshold=t).band_slots for t in (0.1, 0.8, 1)] == [
        1,
        5,
        160,
    ]
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
