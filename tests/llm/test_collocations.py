import random
import re
from collections import Counter

from gridiron.llm import collocations as C


def expected(rows, top, least=30):
    """Every phrase counted, cut and ranked, one text at a time."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*[found[i:] for i in range(k)]))
    for lang, f in counts.items():
        ranked = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(100 * n >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, n in f.items() if len(q) > len(p) and n >= least):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


def made_up_texts():
    """Words drawn from a few, with phrases that recur."""
    rng = random.Random(11)
    words = ["New", "york", "été", "of", "the", "a", "b", "x" * 50, "%%", "\xa0"]
    for i in range(1_800):
        text = [rng.choice(words) + rng.choice(["", "", "", " ", "\t", ".", "\n"]) for _ in range(rng.randrange(30))]
        if i > 600:  # a phrase that begins late
            text.insert(0, "ad hoc  group Meeting" if i % 2 else "ad hoc\tgroup")
        yield rng.choice(["en", "en", "fr", None, ""]), " ".join(text)
    yield "en", "the same word " * 20_000
    yield from [("en", None), ("en", ""), (None, " .\n")]


def test_collocations_equal_brute_force(spark, monkeypatch):
    rows = list(made_up_texts())
    docs = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    want = sorted(expected(rows, 25))
    assert len(want) > 40
    for span, slots in ((C.SPAN, C.SLOTS), (1_000, (16, 16))):  # short spans and shared slots change nothing
        monkeypatch.setattr(C, "SPAN", span)
        monkeypatch.setattr(C, "SLOTS", slots)
        assert sorted(tuple(r) for r in C.collocations(docs, 25).collect()) == want
    assert C.collocations(docs.limit(0)).count() == 0
