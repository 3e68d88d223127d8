import random
from collections import defaultdict

import pytest

from starload.llm.substring_dedup import longest_repeats, remove_repeated_passages
from tests.builders import collect_multiset, collect_dict
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_words,
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[bytes]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    tokenized = [
        (2**63 if doc_id is None else doc_id, doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_rank = defaultdict(lambda: 2**63)
    for rank, _, words in tokenized:
        for ngram in get_ngrams(words):
            min_rank[ngram] = min(min_rank[ngram], rank)
    results = []
    for rank, doc_id, words in tokenized:
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if min_rank[ngram] < rank
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return results


def collect_results(df) -> list[tuple]:
    rows = df.collect()
    return [
        (r.doc_id, r.n_words, r.n_removed, tuple(r.text.encode().split())) for r in rows
    ]


def make_overlapping_texts() -> list[tuple]:
    """Build texts from slices of frequent, periodic and rare passages, plus unique words."""
    rng = random.Random(2)
    passages = [
        generate_words(160, "hot"),
        ["la"] * 160,
        ["tick", "tock"] * 80,
        generate_words(160, "rare"),
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 1_000), 120):
        words = []
        for part in range(rng.randint(0, 3)):
            start, [passage] = rng.randrange(80), rng.choices(passages, [10, 2, 2, 1])
            words += passage[start : start + rng.randint(40, 75)] + generate_words(
                part * 9, (doc_id, part)
            )
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("window", "first_length"), [(50, 12), (50, 50), (7, 1), (1, 1)]
)
def test_passage_removal_matches_brute_force(spark, as_if_large, window, first_length):
    docs = documents(spark, make_overlapping_texts())
    deduped_df = remove_repeated_passages(
        docs, window=window, first_length=first_length
    )
    assert collect_multiset(collect_results(deduped_df)) == collect_multiset(
        brute_force(make_overlapping_texts(), window)
    )


def test_removes_only_full_windows_and_preserves_remaining_whitespace(spark):
    passage = " ".join(generate_words(50, "passage"))
    truncated = passage.rpartition(" ")[0]
    rows = [(1, f"{passage} {passage}"), (2, f" é\n{passage}\tz  y "), (3, truncated)]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert collect_dict(deduped_df, "doc_id", "text") == dict(rows) | {2: " é\nz  y "}
    assert collect_dict(deduped_df, "doc_id", "removed") == {1: [], 2: [(1, 51)], 3: []}


def test_window_doubles_until_no_candidates_remain(spark):
    lengths = [49, 50, 99, 100, 450]
    rows = [
        (2 * n + copy, " ".join([f"c{copy}", *generate_words(n, n)]))
        for n in lengths
        for copy in (0, 1)
    ]
    repeat_lengths = collect_dict(
        longest_repeats(documents(spark, rows)), "doc_id", "repeat_words"
    )
    assert [repeat_lengths[2 * n + copy] for copy in (0, 1) for n in lengths] == [
        0,
        50,
        50,
        100,
        400,
    ] * 2


def test_edge_case_rows_match_brute_force(spark):
    deduped_df = remove_repeated_passages(make_edge_case_documents(spark))
    assert collect_multiset(collect_results(deduped_df)) == collect_multiset(
        brute_force(EDGE_CASE_ROWS, 50)
    )
    assert_columns_preserved(deduped_df, "n_words")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
