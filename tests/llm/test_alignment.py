"""Token alignment against plain Python. All texts are made up."""

import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from liftwise.llm import alignment, queries
from liftwise.llm.tokens import tokenizer_path

LOT = random.Random(3)
TEXTS = [None, "", " ", "a", "Hello  world\n\n", "▁ literal mark", "<|endoftext|> and </s> are text", "é日本 🙂 x\x00y",
         "ab" * 3000, "x" * 5000, "1234567 89", *(" ".join("".join(LOT.choices("aeinrst", k=LOT.randint(1, 9)))
                                                   for _ in range(n)) for n in (3, 40, 40, 700))]
TEXTS.append(TEXTS[-1])


def by_hand(texts):
    """The rows of the query, from both libraries' own tokens and loops over bytes."""
    bpe = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    # How byte-level BPE writes bytes: printable ones as themselves, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    assert set(byte) == set(ByteLevel.alphabet())
    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte[c] for c in bpe.id_to_token(i))) for i in bpe.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        groups, at, ends = [], [0, 0], [0, 0]
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole:
            while at[0] < len(a):
                now = [[], []]
                while not now[0] or ends[0] != ends[1]:
                    k = int(ends[1] < ends[0]) if now[0] else 0
                    now[k].append((a, b)[k][at[k]][0])
                    ends[k] += len((a, b)[k][at[k]][1])
                    at[k] += 1
                groups.append(now)
        docs.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in docs]
    count = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    rows = []
    for i, (groups, found) in enumerate(zip(docs, links)):
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()),
                     sum(n for (a, b), n in found.items() if count[a, b] == most[a]),
                     sum(n * count[p] for p, n in found.items()), sha256(shown.encode()).hexdigest() if groups else ""))
    return rows


def test_alignment_equals_plain_loops(spark, documents, tmp_path):
    documents(TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.token_alignment(spark, str(tmp_path)).collect()))
    assert found == by_hand(TEXTS)


def test_alignment_of_no_rows_and_repeated_rows(spark, documents):
    files = [tokenizer_path(f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    assert alignment.align(documents(TEXTS).limit(0), *files).count() == 0
    docs = documents(["one two"]).union(documents(["one two"]))
    assert [r.n_groups for r in alignment.align(docs, *files).collect()] == [2, 2]
