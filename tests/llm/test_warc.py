import gzip
import random
from base64 import b32encode
from hashlib import sha1, sha256
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from starload.llm.warc import (
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.builders import collect_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents

PAGES = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, **headers) -> bytes:
    fields = {"WARC_Type": "resource", "Content_Length": len(block)} | headers
    header_text = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return gzip.compress(
        f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n", mtime=0
    )


def read(*members: bytes, limit: int = 1 << 30) -> list[dict]:
    return list(read_records(BytesIO(b"".join(members)), limit))


def summarize_records(records) -> list[tuple]:
    id_exprs = ["bigint(headers['page-id'])", "bigint(headers['refers-to-page-id'])"]
    return records.selectExpr(*id_exprs, "record_type", "payload", "problem").collect()


def test_blocks_are_framed_by_length_regardless_of_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        random.Random(0).randbytes(3 << 20),
        make_gzip_member(b"x"),
    ]
    members = [
        make_gzip_member(b, WARC_Block_Digest=f"sha256:{sha256(b).hexdigest()}")
        for b in blocks
    ]
    records = read(*members)
    assert [record["payload"] for record in records] == blocks
    assert [r["offset"] for r in records] == [
        len(b"".join(members[:i])) for i in range(4)
    ]


# Synthetic records, deliberately corrupted for this test.
CORRUPT_MEMBERS = {
    "block-digest": make_gzip_member(b"abc", WARC_Block_Digest="sha1:AAAA"),
    "payload-digest": make_gzip_member(b"abc", WARC_Payload_Digest="sha1:AAAA"),
    "Content-Length": make_gzip_member(b"abc", Content_Length=2),
    "incorrect data check": make_gzip_member(b"abc")[:-8] + bytes(8),
    "broken gzip": make_gzip_member(bytes(range(200)))[:40],
    "not a WARC": gzip.compress(b"hello"),
    "more than 1000": make_gzip_member(bytes(5_000)),
}


@pytest.mark.parametrize("problem", CORRUPT_MEMBERS)
def test_reports_corrupt_record_and_reads_adjacent_records(problem):
    before, corrupt, after = read(
        make_gzip_member(b"one"),
        CORRUPT_MEMBERS[problem],
        make_gzip_member(b"two"),
        limit=1000,
    )
    assert (before["payload"], after["payload"]) == (b"one", b"two")
    assert problem in corrupt["problem"]


def test_content_length_with_thousands_of_digits_is_validated_by_value():
    # Both lengths are synthetic test values.
    lengths = ["9" * 5_000, "0" * 5_000 + "3"]
    oversized, zero_padded = read(
        *[make_gzip_member(b"abc", Content_Length=length) for length in lengths]
    )
    assert "Content-Length" in oversized["problem"]
    assert zero_padded["payload"] == b"abc"


def test_resolve_revisits_restores_all_payloads(spark, as_if_large, tmp_path):
    rows = [(i, "u", f"<p>{i % 20 if i % 3 else 'hot'}</p>") for i in range(90)]
    rows += [
        (90, "u", None),
        (91, "u", ""),
        (None, "u", "<p>hot</p>"),
        rows[0],
        rows[3],
    ]
    write_archives(make_df(spark, PAGES, rows).repartition(3), str(tmp_path))
    resolved = summarize_records(resolve_revisits(read_archives(spark, str(tmp_path))))
    assert collect_multiset(
        (page_id, payload, problem) for page_id, _, _, payload, problem in resolved
    ) == collect_multiset(
        (page_id, (html or "").encode(), None) for page_id, _, html in rows
    )


def test_revisit_falls_back_to_digest_and_reports_missing_response(spark, tmp_path):
    digest = f"sha1:{b32encode(sha1(b'abc').digest()).decode()}"
    members = [
        make_gzip_member(b"abc", WARC_Type="response"),
        make_gzip_member(b"", WARC_Type="revisit", WARC_Payload_Digest=digest),
        make_gzip_member(b"", WARC_Type="revisit", WARC_Refers_To="<urn:elsewhere>"),
        CORRUPT_MEMBERS["not a WARC"],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    resolved = resolve_revisits(read_archives(spark, str(tmp_path))).sort("offset")
    assert resolved.select("payload", "problem").collect() == [
        (b"abc", None),
        (b"abc", None),
        (None, "the revisited response is missing"),
        (None, "not a WARC record"),
    ]


@pytest.mark.parametrize("streamed", [True, False])
def test_duplicate_payloads_are_written_as_revisit_records(
    spark, as_if_large, tmp_path, streamed
):
    # The pages and the header injection attempt are synthetic test data.
    html = "<p>é</p>"
    folder = f"{tmp_path}/my archives"
    rows = [
        (9, "http://a.example/é\r\nWARC-Type: x", html),
        (3, None, html),
        (None, "u", html),
    ]
    rows += [(4, "u", "b"), (5, "u", "b")]
    write_archives(make_df(spark, PAGES, rows), folder, min_revisit_bytes=2)
    records = read_archives(spark, folder, streamed=streamed)
    assert collect_multiset(summarize_records(records)) == collect_multiset(
        [
            (3, None, "response", html.encode(), None),
            (9, 3, "revisit", None, None),
            (None, 3, "revisit", None, None),
            (4, None, "response", b"b", None),
            (5, None, "response", b"b", None),
        ]
    )
    digest = b32encode(sha1(html.encode()).digest()).decode()
    duplicates_df = records.filter(F.col("payload_digest") == digest)
    target_ids = duplicates_df.selectExpr(
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) id"
    )
    assert list(collect_multiset(target_ids).values()) == [3]
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES, rows), folder)


def test_edge_case_rows_round_trip_and_archives_are_valid_gzip(spark, tmp_path):
    columns = {"id_column": "doc_id", "url_column": "source", "html_column": "text"}
    manifest = write_archives(make_edge_case_documents(spark), str(tmp_path), **columns)
    revisits = {EDGE_CASE_ROWS[1]: 1, EDGE_CASE_ROWS[6]: 4}
    assert collect_multiset(
        summarize_records(read_archives(spark, str(tmp_path)))
    ) == collect_multiset(
        (
            (row[0], revisits[row], "revisit", None, None)
            if row in revisits
            else (row[0], None, "response", (row[1] or "").encode(), None)
        )
        for row in EDGE_CASE_ROWS
    )
    counts = [
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1")
        for file in tmp_path.iterdir()
    ]
    assert collect_multiset(manifest, "records") == collect_multiset(zip(counts))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES, []), f"{tmp_path}/new").collect() == []
    assert read_archives(spark, f"{tmp_path}/new").collect() == []
