import pytest

from starload.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    parse_phrases,
    with_fingerprints,
)
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def parse_levels(text: str) -> list[list[int]]:
    return [phrase_ids.tolist() for phrase_ids, _ in parse_phrases([text])]


@pytest.mark.parametrize("offset", [1, 2, 3, 50, 1_001])
def test_interior_phrases_are_independent_of_passage_offset(offset):
    passage = generate_text(3_000, "passage")
    document_levels = parse_levels(
        generate_text(500, offset)[:offset] + passage + generate_text(40, "after")
    )
    for passage_phrases, document_phrases in zip(
        parse_levels(passage)[:5], document_levels
    ):
        assert len(passage_phrases) > 30
        assert str(passage_phrases[6:-6])[1:-1] in str(document_phrases)


@pytest.mark.parametrize(
    "text", ["x", "ab", "a" * 9_000, "ab" * 5_000, generate_text(2_000, "any")]
)
def test_parse_has_single_root_and_logarithmic_depth(text):
    assert len(parse_levels(text)[-1]) == 1
    assert len(parse_levels(text)) <= len(text).bit_length() + 1


def test_parse_is_independent_of_other_texts_in_batch():
    texts = ["aa", "", "a", "ab", generate_text(300, 1), "b", generate_text(20, 2), ""]
    for i, text in enumerate(texts):
        batched_levels = [
            phrase_ids[text_indices == i].tolist()
            for phrase_ids, text_indices in parse_phrases(texts)
        ]
        assert [
            phrase_ids for phrase_ids in batched_levels if phrase_ids
        ] == parse_levels(text)


def test_similarity_approximates_text_overlap(spark):
    a, b, c = (generate_text(1_500, seed) for seed in "abc")
    pairs = [(a, a, 1), (None, "", 1), (a + b, b + a, 1), (a + b, b + c, 1 / 3)]
    pairs += [(a, b, 0), (a, "", 0)]
    pairs_df = make_df(spark, "one string, other string, share double", pairs)
    results = pairs_df.select(
        fingerprint_similarity(fingerprint("one"), fingerprint("other")), "share"
    ).collect()
    assert [row[0] for row in results] == pytest.approx(
        [row.share for row in results], abs=0.1
    )
    null_fingerprint_df = pairs_df.selectExpr("one", "binary(NULL) AS nothing")
    assert (
        null_fingerprint_df.select(
            fingerprint_similarity(fingerprint("one"), "nothing")
        ).first()[0]
        is None
    )


def test_edge_case_fingerprints_match_only_for_equal_texts(spark):
    result_df = with_fingerprints(make_edge_case_documents(spark))
    pairs = [(row.text or "", row.fingerprint) for row in result_df.collect()]
    assert len(pairs) == len(EDGE_CASE_ROWS) and dict(pairs)[""] == bytes(264)
    assert len(set(pairs)) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert_columns_preserved(result_df, "fingerprint")
    assert with_fingerprints(documents(spark, [])).collect() == []
