import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from gridiron.llm import token_alignment as T

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the folder of the tokenizers")


def texts():
    rng = random.Random(5)
    words = ["The", "naïve", "Straße", "don't", "1234", "日本語", "🙂🙂", "<|endoftext|>", "</s>", "  ", "\t", "\n\n", "▁",
             "...", "é", " ", "%%%", "internationalisation", "\x00", "ﬁ", "　"]
    odd = [None, "", " ", "\n", " leading", "trailing ", "▁", "x" * 70_000, " " * 5_000 + "a", "﻿"]
    return odd + ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(150)]


def expected(rows):
    """Each pair of tokens compared by its bytes, with the tokenizers' own code."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_tool = Tokenizer.from_file(f"{FOLDER}/{T.BYTE_BPE}")
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{T.PIECE_BPE}")
    signs = T.byte_signs()
    found, counts = [], Counter()
    for text in rows:
        a = a_tool.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tool.encode(text or "")
        a_bytes = [bytes(signs[c] for c in a_tool.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i)
                   else b_tool.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            found.append(None)
            continue
        ends = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
        links, j = [], 0
        for i, end in enumerate(ends[0]):
            while ends[1][j] <= end - len(a_bytes[i]):
                j += 1
            k = j
            while k < len(b) and ends[1][k] - len(b_bytes[k]) < end:
                links.append((a[i], b[k]))
                k += 1
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            i, j = p, q
        counts.update(set(links))
        found.append((len(a), len(b), groups, links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    for doc, row in enumerate(found):
        if row is None:
            yield doc, 0, 0, 0, 0, 0, 0, ""
            continue
        a, b, groups, links = row
        yield (doc, a, b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
               sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


def test_links_equal_pairs_compared_one_by_one(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(rows)], "doc_id bigint, text string, pairs string, n_a int")
    files = f"{FOLDER}/{T.BYTE_BPE}", f"{FOLDER}/{T.PIECE_BPE}"
    want = sorted(expected(rows))
    assert sum(r[1] > 0 for r in want) > 50 and sum(r[1] == 0 for r in want) > 2
    for sent, block in ((T.SENT_PAIRS, T.BLOCK), (40, 500), (0, 500)):  # all pairs sent, some, and none
        monkeypatch.setattr(T, "SENT_PAIRS", sent)
        monkeypatch.setattr(T, "BLOCK", block)
        assert sorted(tuple(r) for r in T.token_links(docs, *files).collect()) == want
    assert T.token_links(docs.limit(0), *files).count() == 0


def test_very_long_white_space_is_encoded(monkeypatch):
    tokens = T.ByteTokens(f"{FOLDER}/{T.BYTE_BPE}")
    text = "a" + " " * 3_000 + "b\n"
    quick = tokens.encode(text).tolist()
    monkeypatch.setattr(T, "LONG_RUN", 2_000)
    assert tokens.encode(text).tolist() == quick
