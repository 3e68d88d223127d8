"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starload.llm.arrays import list_offsets

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256

_WORD_PUNCTUATION_PATTERN = r"^(\pL+)([.,;:!?*#%&$]+)$"
_PROBE_TEXT = (
    "The  Cat's\tcafé, ÉTÉ!! o'clock\n12.5% <|endoftext|> <|ENDOFTEXT|> a-b … 漢字. x"
)


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Gives the ids that the tokenizer gives, without special tokens added.

    A tokenizer that marks word ends and ignores case and white space encodes every word on its own.
    It is asked about each different word only once, which is several times as fast as giving it the
    texts. Any other tokenizer gets the texts.
    """

    def __init__(self, definition: str):
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self._goes_by_word = False
        if suffix:
            ids = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(ids.values()) + 1, bool)
            self._ends_word[list(ids.values())] = [
                token.endswith(suffix) for token in ids
            ]
            trial = pa.array([_PROBE_TEXT])
            self._goes_by_word = _encode_by_word(trial, self._spelled).equals(
                self._whole(trial)
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        return (
            _encode_by_word(texts, self._spelled)
            if self._goes_by_word
            else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array([self._ids(text) for text in texts.to_pylist()], TOKEN_IDS_TYPE)

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _spelled(self, words: pa.Array) -> pa.ListArray:
        """Let "Word," share the work done for "word". Special tokens keep their case."""
        folded = pc.if_else(
            pc.match_substring(words, "<"), words, pc.ascii_lower(words)
        )
        parted = pc.replace_substring_regex(folded, _WORD_PUNCTUATION_PATTERN, r"\1 \2")
        return _encode_by_word(parted, self._remembered)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        if len(self._known) > WORD_CACHE_SIZE:
            self._forget()
        places = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        is_plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for chosen, encode in (
            (is_new & is_plain, self._plain),
            (is_new & ~is_plain, self._whole),
        ):
            new = words.filter(chosen)
            places[chosen] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self._known_ids = pa.concat_arrays([self._known_ids, encode(new)])
        return self._known_ids.take(places)

    def _plain(self, words: pa.Array) -> pa.ListArray:
        """Words of letters go in many at a time, and are told apart again by their word ends."""
        parts = [pa.array([], TOKEN_IDS_TYPE)]
        spelled = words.to_numpy(zero_copy_only=False)
        for start in range(0, len(words), WORDS_PER_CALL):
            some = slice(start, start + WORDS_PER_CALL)
            ids = self._ids(" ".join(spelled[some]))
            offsets = np.flatnonzero(np.append(True, self._ends_word[ids]))
            part = pa.ListArray.from_arrays(offsets, ids)
            parts.append(
                part if len(part) == len(words[some]) else self._whole(words[some])
            )
        return pa.concat_arrays(parts)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], TOKEN_IDS_TYPE
        )


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode the different words of ``texts``, and string each text's ids together from theirs."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    ids = encode_words(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(
        list_offsets(ids)[list_offsets(words)], ids.flatten()
    )
