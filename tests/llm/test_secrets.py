"""Secrets found by brute force; every credential here is made up for the tests."""
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from gridiron.llm.secrets_scan import WINDOW, document_secrets, find_secrets, peak_entropy

KINDS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def known_spans(text):
    return sorted((m.start(), m.end(), kind) for kind, (pattern, group, least) in KINDS.items()
                  for m in pattern.finditer(text or "") if len(m[group]) >= least)


def test_known_formats_equal_brute_force(spark):
    rng = random.Random(2)
    parts = ["Password = ", "api_key:'", "TOKEN=", "AKIA", "deadbeef", "0123456789", "ABCDEFGH12", " ", "\n", "é", "🙂", "secret", ".", "/", "'"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, kind string")
    found = {r["doc_id"]: sorted((s["start"], s["end"], s["kind"]) for s in r["known"]) for r in find_secrets(docs).collect()}
    assert found == {i: known_spans(t) for i, t in enumerate(texts)}
    assert sum(map(len, found.values())) > 200
    assert find_secrets(docs.limit(0)).count() == 0


def test_sliding_entropy_equals_each_window_counted(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(string.ascii_letters[:n] + "/+=") for _ in range(rng.randrange(20, 70))) for n in (1, 3, 9, 50)]

    def entropy(window):
        return -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(window).values())

    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", peak_entropy(F.col("text"))).collect()
    for text, bits in rows:
        assert math.isclose(bits, max(entropy(text[i:i + WINDOW]) for i in range(len(text) - WINDOW + 1)), abs_tol=1e-9)


def test_long_strings_and_many_hashes_finish(spark):
    rng = random.Random(6)
    image = "data:image/png;base64," + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(100_000))
    log = "\n".join(f"{rng.getrandbits(128):032x}" for _ in range(10_000))
    docs = spark.createDataFrame([(1, image), (2, log)], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in find_secrets(docs).collect()}
    assert len(found[2]["known"]) == 10_000 and not found[2]["random"]
    assert [s["end"] - s["start"] for s in found[1]["random"]] == [100_000]


def test_every_document_has_a_row(spark, odd):
    assert document_secrets(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
