import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.arrays import SpanHashes, WordSpans, rebatch_by_bytes

TEXTS = st.lists(st.text("ab\x00é漢 \t\n\x0b\x0c\r\x1c ", max_size=40), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_spans_match_split_and_hash_without_collisions(texts):
    spans = WordSpans(pa.array(["skipped", *texts])[1:])
    words = [
        spans.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]
    assert words == [word for text in texts for word in text.encode().split()]
    assert spans.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(words))
        == len(set(spans.hashes()))
        == len(set(zip(words, spans.hashes())))
    )


def test_span_hashes_match_for_equal_spans_and_are_order_sensitive():
    values = np.array([7, 1, 2, 3, 1, 2, 3, 2, 1], np.uint64)
    hashes = SpanHashes(values).of_windows(3)
    assert hashes[1] == hashes[4] == SpanHashes(values[1:4]).of_windows(3)[0]
    assert len(set(hashes)) == len(hashes) - 1
    assert len(SpanHashes(values).of_windows(10)) == 0


def test_rebatching_is_independent_of_input_batch_size():
    input_batch = pa.record_batch({"text": ["x" * (i * 37 % 900) for i in range(100)]})
    results = [
        [
            batch.to_pydict()
            for batch in rebatch_by_bytes(
                pa.table(input_batch).to_batches(batch_size), 3_000
            )
        ]
        for batch_size in (1, 7, 100)
    ]
    assert results[0] == results[1] == results[2]
    assert [text for batch in results[0] for text in batch["text"]] == input_batch[
        "text"
    ].to_pylist()
