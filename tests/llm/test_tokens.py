"""Word-by-word encoding equals the tokenizer's own encoding of whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftwise.llm.tokens import ByteEncoder, Encoder, tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS = {f: (Encoder(tokenizer_path(f), words=50), Tokenizer.from_file(tokenizer_path(f))) for f in FILES}

# Made up to hit the rules at the seams: white space of all kinds, contractions, special tokens, accents.
PARTS = st.sampled_from(["a", "The", "it's", "'s", "don't", "İx", "é", "é", "́", "42", "x1", "--", "<|endoftext|>",
                         " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x85", "\0", "ß.", ",", ".", "(", "=\u0338", "'", "_", "日本", "🙂"])


@pytest.mark.parametrize("file", FILES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=4))
def test_same_ids_as_whole_texts(file, texts):
    words, whole = ENCODERS[file]
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(pa.array(texts, pa.string()))] == want


def test_null_and_empty_have_no_ids():
    assert ENCODERS[FILES[0]][0].encode(pa.array([None, "", "a"]))[:2] == [b"", b""]


BYTES = ByteEncoder(tokenizer_path("byte_bpe_50k.tiktoken"))


@settings(max_examples=400, deadline=None)
@given(text=st.lists(PARTS, max_size=12).map("".join))
def test_rank_file_gives_the_same_ids_and_their_widths(text):
    ids = BYTES.ids(text)
    assert ids.tolist() == ENCODERS[FILES[0]][1].encode(text, add_special_tokens=False).ids
    assert BYTES.widths[ids].sum() == len(text.encode())


def test_rank_file_takes_very_long_words():
    for text in ("^" * 300_000, "a" * 300_000, " " * 300_000):
        assert BYTES.widths[BYTES.ids(text)].sum() == len(text)
