"""Token ids of whole texts, from public tokenizer files."""

from __future__ import annotations

import base64
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from liftwise.llm.words import text_bytes

# White space besides the six ASCII characters; texts that hold any are encoded in one go.
_OTHER_SPACE = "[\x00\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SPACE, _LETTER, _MARK = 1, 2, 4  # kinds of ASCII characters; an apostrophe belongs to what stands beside it


def _kinds() -> np.ndarray:
    out = np.zeros(256, dtype=np.uint8)
    for code in range(128):
        c = chr(code)
        if c in " \t\n\x0b\f\r":
            out[code] = _SPACE
        elif c.isalpha():
            out[code] = _LETTER
        elif c in string.punctuation and c != "'":
            out[code] = _MARK
    return out


_KIND = _kinds()


class Encoder:
    """Encodes texts with a tokenizer file, piece by piece where that gives the same ids.

    For tokenizers that split at white space and around punctuation before
    merging (byte-level BPE and BPE with word ends), a text's ids are those of
    its pieces in a row. Pieces repeat: Arrow finds the different ones of a
    batch, and most of those come from a dictionary. It has two generations of
    at most ``words`` entries each: full ones are dropped, pieces in use move on.
    """

    def __init__(self, path: str, words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([_OTHER_SPACE, *special])
        self.words = words
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, words: list[str]) -> list[bytes]:
        """Ids of words that are a blank and letters, many to a call: the tokenizer numbers the words."""
        out = []
        for at in range(0, len(words), 50):
            part = words[at:at + 50]
            found = self.tokenizer.encode("".join(part), add_special_tokens=False)
            ids, owner = np.array(found.ids, dtype="<u4"), np.array(found.word_ids)
            cuts = np.flatnonzero(np.diff(owner)) + 1
            if len(cuts) + 1 != len(part):  # it splits one of them further
                out += self._whole(part)
                continue
            data, cuts = ids.tobytes(), [0, *(4 * cuts).tolist(), 4 * len(ids)]
            out += [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Make sure that ``young`` holds all of ``pieces``, which differ."""
        missing = [p for p in pieces if p not in self.young]
        if len(self.young) + len(missing) > self.words:
            self.old, self.young, missing = self.young, {}, pieces
        self.young.update((p, self.old[p]) for p in missing if p in self.old)
        missing = [p for p in missing if p not in self.young]
        plain = [p for p in missing if p[0] == " " and p[1:].isalpha()]
        self.young.update(zip(plain, self._plain(plain)))
        other = [p for p in missing if p not in self.young]
        self.young.update(zip(other, self._whole(other)))

    @staticmethod
    def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and the index of each text's first one (one more at the end).

        A piece starts at white space, and where letters and punctuation meet.
        """
        data, offsets = text_bytes(texts)
        kind = _KIND[data]
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = (kind[1:] | kind[:-1]) == _LETTER | _MARK
        starts[1:-1] |= (kind[1:] == _SPACE) & (kind[:-1] != _SPACE)
        starts[offsets] = True
        starts = np.flatnonzero(starts)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        return pieces, np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        uncut = pc.fill_null(pc.match_substring_regex(texts, self.uncut), False)
        pieces, bounds = self._pieces(pc.if_else(uncut, "", texts))
        pieces = pieces.dictionary_encode()
        known = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(known)
        ids = pa.array(map(self.young.__getitem__, known), pa.large_binary(), size=len(known)).take(pieces.indices)
        ends, data = (np.frombuffer(b, t) if b else np.zeros(1, t) for b, t in zip(ids.buffers()[1:], (np.int64, np.uint8)))
        ends = ends[bounds]
        out = [data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        for i in np.flatnonzero(uncut.to_numpy(zero_copy_only=False)):
            out[i] = self._whole([texts[i].as_py()])[0]
        return out


# How byte-level BPE cuts a text into words before it merges bytes.
BYTE_BPE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts by a file of byte-level BPE ranks (base64 token and id per line).

    Its tokens are byte strings whose lengths, in ``widths``, add up to the
    text's UTF-8 length. The id after the last rank stands for the text
    ``<|endoftext|>``, as in the tokenizer file of the same vocabulary.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {"<|endoftext|>": len(ranks)}
        self.coder = tiktoken.Encoding("byte-bpe", pat_str=BYTE_BPE_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.widths = np.zeros(len(ranks) + 1, dtype=np.int64)
        for token, rank in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.widths[rank] = len(token)

    def ids(self, text: str | None) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        return self.coder.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The process's encoder for a rank file, kept between batches."""
    return ByteEncoder(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file, kept between batches."""
    return Encoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
