from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from starload.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from starload.llm.quotient_filter import QuotientFilter
from tests.builders import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, sha256(content).hexdigest())
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_quotient_filters_of_different_sizes_merge_losslessly():
    rng = np.random.default_rng(0)
    fingerprints = np.append(rng.integers(0, 2**60, 3_000), [0, 1, 2**60 - 1])
    samples = [
        fingerprints[:0],
        fingerprints[-3:],
        *(rng.choice(fingerprints, size) for size in (1, 40, 70_000)),
    ]
    merged = QuotientFilter.merge(
        QuotientFilter.of(*np.unique(sample, return_counts=True)) for sample in samples
    )
    assert list(zip(*merged.entries())) == sorted(
        Counter(np.concatenate(samples)).items()
    )
    assert len(merged.remainders) < 7 * len(fingerprints)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "a b"), (3, "a\t b"), (2, " ab\n"), (4, "A b"), (5, "a b")]
    groups_df = exact_duplicate_groups(documents(spark, rows))
    expected = [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)]
    assert collect_multiset(
        groups_df, "doc_id", "keep_id", "group_size"
    ) == collect_multiset(expected)


@pytest.mark.parametrize("bits", [3, 60])
def test_groups_are_exact_with_skew_and_fingerprint_collisions(
    spark, as_if_large, bits
):
    rows = [
        (i, "hot" + " " * (i % 7) if i % 3 == 0 else f"t {i % 170}") for i in range(300)
    ]
    groups_df = exact_duplicate_groups(documents(spark, rows), fingerprint_bits=bits)
    assert collect_multiset(groups_df) == collect_multiset(brute_force(rows))


def test_groups_and_deduplicates_edge_case_rows(spark):
    expected = brute_force(EDGE_CASE_ROWS)
    assert collect_multiset(
        exact_duplicate_groups(make_edge_case_documents(spark))
    ) == collect_multiset(expected)
    deduplicated_df = drop_exact_duplicates(make_edge_case_documents(spark))
    assert collect_multiset(deduplicated_df, "doc_id") == collect_multiset(
        row[:1] for row in expected if row[3]
    )
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []


def test_ignores_only_ascii_whitespace(spark):
    code_points = [*range(0x100), 0x2003, 0x2020, 0x2028, 0x3000]
    rows = [
        (-1, "ab"),
        *[
            (code_point, f" a{chr(code_point) * 2} b{chr(code_point)}")
            for code_point in code_points
        ],
    ]
    groups_df = exact_duplicate_groups(documents(spark, rows)).filter("group_size > 1")
    assert {row.doc_id for row in groups_df.collect()} == {-1, *range(0x09, 0x0E), 0x20}
