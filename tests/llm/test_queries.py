"""Test the jobs on the sample tables against SQL and plain Python reference implementations."""

import zlib
from base64 import b32encode
from hashlib import sha1

import numpy as np
import pytest

from starload.llm import queries
from starload.sql import load_sql
from tests.builders import collect_multiset
from tests.comparison import assert_matches_sql, sample_folder
from tests.llm.test_packing import encode_text


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("job", [queries.exact_duplicates, queries.repeated_passages])
def test_job_matches_reference_sql(spark, folder, job):
    assert_matches_sql(job(spark, folder), load_sql("llm", job.__name__), folder)


def test_packed_pieces_have_correct_checksums_and_low_padding(spark, folder, texts):
    token_ids = {
        doc_id: np.array([*encode_text(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = sorted(queries.packed_pieces(spark, folder).collect())
    offsets = dict.fromkeys(token_ids, 0)
    for piece in pieces:
        assert piece.start == offsets[piece.doc_id]
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert sum(offsets.values()) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_shard_places_reports_size_and_checksum_per_document(spark, folder, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert collect_multiset(
        queries.shard_places(spark, folder), "doc_id", "size", "text_crc32"
    ) == collect_multiset(expected)


def test_archived_pages_round_trip_with_sizes_and_digests(spark, folder, tmp_path):
    pages = queries.read_table(spark, folder, "pages")
    pages = pages.union(pages.selectExpr("page_id + 1000000", "url", "html"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_id_by_html = [], {}
    for page_id, _, html in sorted(pages.collect()):
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = b32encode(sha1(html.encode()).digest()).decode()
        expected.append((page_id, len(html.encode()), digest, *type_and_ref, True))
    assert collect_multiset(
        queries.archived_pages(spark, str(tmp_path))
    ) == collect_multiset(expected)


def test_mixture_matches_target_weights_within_two_epoch_cap(spark):
    folder = sample_folder("sf0.1")
    corpus = queries.read_table(spark, folder, "documents").toPandas()
    word_counts = corpus.text.str.split().str.len()
    crawl_word_count = word_counts[corpus.source.isin(queries.CRAWL_SOURCES)].sum()
    mixture = queries.source_mixture(spark, folder).toPandas()
    assert mixture.tokens.sum() == pytest.approx(word_counts.sum(), rel=0.02)
    expected_crawl_tokens = min(
        queries.DOMAIN_WEIGHTS["crawl"] * word_counts.sum(), 2 * crawl_word_count
    )
    assert mixture.tokens[mixture.domain == "crawl"].sum() == pytest.approx(
        expected_crawl_tokens, rel=0.01
    )
    curated = mixture[mixture.domain == "curated"].groupby("lang").tokens.sum()
    assert (curated / curated.sum()).to_dict() == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.01
    )
