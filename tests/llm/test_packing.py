from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from starload.llm.tokens import Encoder, tokenizer_file
from tests.builders import collect_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

VOCABULARY = tokenizer_file("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
EDGE_CASE_STRINGS = [
    *"aZéİΣ漢1'.,!<|́ \x1c\x85 \n",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def validate_and_group_sequences(pieces: list, limits: SequenceLimits) -> list[list]:
    """Group pieces by sequence, asserting that each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        usage = np.sum(
            [(piece.length, 1, piece.loss_tokens) for piece in sequence], axis=0
        )
        assert (usage <= limits).all()
    return list(sequences.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")
    ).map("".join)

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(text_strategy, max_size=5))
    def assert_token_ids_match(texts):
        expected = [encode_text(text, tokenizer) for text in texts]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_token_ids_match()


def test_pairs_examples_with_high_and_low_loss_token_counts():
    examples = [Piece(i, 0, 50, 10 if i < 4 else 40) for i in range(8)]
    sequences = list(
        fill_sequences(examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50))
    )
    assert [
        sorted(piece.loss_from for piece in sequence) for sequence in sequences
    ] == [[10, 40]] * 4


def test_instruction_packing_respects_limits_and_splits_only_oversized_examples(spark):
    # The prompts and answers are synthetic.
    rows = [
        (i, generate_text(i * 7 % 30, -i), generate_text(i * 11 % 20, i))
        for i in range(300)
    ]
    rows += [
        (300, generate_text(200, "long prompt"), generate_text(200, "long answer")),
        (301, None, None),
    ]
    examples_df = make_df(spark, "doc_id bigint, ask string, text string", rows)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    pieces = pack_examples(
        examples_df, VOCABULARY, 1, limits, prompt_column="ask"
    ).collect()
    validate_and_group_sequences(pieces, limits)
    for doc_id, prompt, answer in rows:
        doc_pieces = sorted(
            (piece for piece in pieces if piece.doc_id == doc_id), key=lambda p: p.start
        )
        token_ids = unpack_token_ids(b"".join(piece.ids for piece in doc_pieces))
        assert token_ids == encode_text(prompt) + encode_text(answer) + [1]
        assert (
            sum(piece.loss_tokens for piece in doc_pieces)
            == len(encode_text(answer)) + 1
        )
        assert len(doc_pieces) == 1 or doc_id == 300


def test_splitting_limits_padding_and_is_independent_of_row_order(spark):
    rows = [(i, generate_text(120, i)) for i in range(60)]
    limits = SequenceLimits(512, 8, 512)
    pieces_df, reversed_input_pieces_df = (
        pack_examples(
            documents(spark, input_rows, 1), VOCABULARY, 1, limits, max_padding=4
        )
        for input_rows in (rows, rows[::-1])
    )
    assert collect_multiset(pieces_df) == collect_multiset(reversed_input_pieces_df)
    sequences = validate_and_group_sequences(pieces_df.collect(), limits)
    assert (
        sorted(sum(piece.length for piece in sequence) for sequence in sequences)[1]
        >= 512 - 4
    )
    expected = [
        b"".join(piece.ids for piece in sequence).ljust(4 * 512, b"\0")
        for sequence in sequences
    ]
    assert collect_multiset(
        assemble_sequences(pieces_df, 512), "ids"
    ) == collect_multiset(zip(expected))


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    pieces = pack_examples(make_edge_case_documents(spark), VOCABULARY, 1).collect()
    validate_and_group_sequences(pieces, SequenceLimits())
    expected = [
        (doc_id, start, len(token_ids), tuple(token_ids[start : start + 2048]))
        for doc_id, text in EDGE_CASE_ROWS
        for token_ids in [encode_text(text) + [1]]
        for start in range(0, len(token_ids), 2048)
    ]
    actual = [
        (p.doc_id, p.start, p.doc_tokens, tuple(unpack_token_ids(p.ids)))
        for p in pieces
    ]
    assert collect_multiset(actual) == collect_multiset(expected)


def test_empty_input_returns_no_pieces(spark):
    assert pack_examples(documents(spark, []), VOCABULARY, 1).collect() == []
