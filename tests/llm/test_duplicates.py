import random
import re

import numpy as np

from gridiron.llm import embedding_dedup, line_dedup, minhash_dedup
from gridiron.llm.components import components
from gridiron.llm.embedding_dedup import block_of, cell_count, near_vectors
from gridiron.llm.line_dedup import LineIndex, drop_repeated_lines
from gridiron.llm.minhash_dedup import near_duplicates, shingle_sets, signatures

DOCS = "doc_id bigint, text string, source string, n_lines string"


def _smallest(links, nodes):
    """Smallest node reached from each, one link at a time."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _texts():
    """Copies with a few changed words, made up for the test, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(5))
    texts = [None, "", " \n\t", "One two", "one  TWO", "Ä b c d e", "ä b c d e", "x" * 300_000, "same word " * 3_000]
    for _ in range(12):
        first = [word() for _ in range(rng.choice([8, 60, 400]))]
        texts.append(" ".join(first))
        for _ in range(rng.randrange(9)):
            other = list(first)
            for _ in range(rng.randrange(1 + len(first) // 25)):
                other[rng.randrange(len(other))] = word()
            texts.append("\n".join(other))
    return texts


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = _texts()
    sets = [_shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    root = _smallest(links, range(len(texts)))
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], DOCS)
    expected = {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert len(links) > 40
    for block in (minhash_dedup.SET_BLOCK, 500):  # groups in one block, and in several
        monkeypatch.setattr(minhash_dedup, "SET_BLOCK", block)
        assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs).collect()} == expected
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    texts = [" ".join(map(str, range(a, a + 400))) for a in (0, 40, 120, 1000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    sets = shingle_sets(data, np.cumsum([0, *map(len, texts)]))
    first, *others = signatures(sets)
    for other, registers in zip(sets[1:], others):
        shared = len(np.intersect1d(sets[0], other))
        assert abs((first == registers).mean() - shared / (792 - shared)) < 0.13


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = {r["a"]: r["b"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).df.collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [list(map(float, v)) for v in rng.normal(size=(60, 12))]
    for i in range(0, 60, 3):
        rows += [list(np.array(rows[i]) * 2 + rng.normal(size=12) * spread) for spread in (0.05, 0.5, 0.8)]
    rows = [[float(x) for x in v] for v in rows]
    rows += [rows[0], rows[0], [1.0, 2.0], [2.0, 4.0], [1e200] * 12, [0.0] * 12, [], None, [1.0, None], [float("nan")] * 12, [float("inf"), 1.0]]
    usable = {i: np.array(v, float) / np.max(np.abs(v)) for i, v in enumerate(rows)
              if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i, a in usable.items() for j, b in usable.items()
             if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9]
    root = _smallest(links, range(len(rows)))
    expected = {i: (sum(a == i for a, _ in links), root[i], root[i] == i) for i in range(len(rows))}
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, copies int")
    assert {r[0]: tuple(r)[1:] for r in near_vectors(vectors).collect()} == expected
    assert near_vectors(vectors.limit(0)).count() == 0


def test_ids_in_steps_fill_all_blocks_and_cells_grow():
    blocks = block_of(np.arange(0, 50_000_000, 1_000), np.full(50_000, 25))
    assert np.bincount(blocks, minlength=25).min() > 1_800
    assert [cell_count(n) for n in (1, 5_000, 1_000_000, 100_000_000)] == [1, 5, 1_000, 10_001]


def test_a_cell_of_several_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 150)
    rng = np.random.default_rng(9)
    rows = np.repeat(rng.normal(size=(30, 8)), 20, axis=0) + rng.normal(size=(600, 8)) * 0.3
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    ids = [i * 1_000 for i in range(600)]
    plain = embedding_dedup._deal

    def in_blocks(cells, width):
        return plain(embedding_dedup.Cells(cells.centres, np.full(len(cells.centres), 7)), width)

    monkeypatch.setattr(embedding_dedup, "_deal", in_blocks)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, rows)], "vec_id bigint, embedding array<double>")
    root = _smallest(np.argwhere(np.triu(linked, 1)).tolist(), range(600))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(vectors).collect()}
    assert found == {i * 1_000: (int(linked[i].sum()) - 1, root[i] * 1_000) for i in range(600)}


def test_repeated_lines_stay_in_the_last_document_only(spark):
    line = "This line of more than forty characters is on many pages."
    rare = "This line of more than forty characters is on four pages."
    texts = [f"{i}\n {line.upper() if i % 2 else line}\t\n\n{line}" for i in range(6)]
    texts = [t + (f"\n{rare}" if i < 4 else "") for i, t in enumerate(texts)] + [None, "", "short\n" * 9]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert found[0]["text"] == f"0\n\n{rare}" and (found[0]["n_lines"], found[0]["n_dropped"]) == (5, 2)
    assert found[5]["text"] == texts[5] and found[5]["n_dropped"] == 0
    assert [found[i]["text"] for i in (6, 7, 8)] == ["", "", texts[8]]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_equal_brute_force_with_any_number_of_batches(spark, monkeypatch):
    rng = random.Random(8)
    common = [f"Line {i} of a licence that many documents have, word by word." for i in range(30)]
    pads = ["", " ", "\t\r", "\x0b", "\xa0"]
    texts = [None, "", "\n", "short\nshort", "\n".join(common) * 3]
    for _ in range(150):
        lines = [rng.choice(pads) + rng.choice([str.upper, str])(rng.choice(common)) + rng.choice(pads) for _ in range(rng.randrange(5))]
        texts.append("\n".join(lines + [f"own {rng.random()}"] * rng.randrange(3)))
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\x0c\r"))
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    drops = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != i
    expected = {i: "\n".join(x for x in (t or "").split("\n") if not drops(i, x)) for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for first, batches in ((1_000, 1), (20, 4), (1, 9)):
        monkeypatch.setattr(line_dedup, "FIRST_BATCH", first)
        assert line_dedup.in_doubling_batches(len(texts))[0] == batches
        assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == expected


def test_a_text_of_many_dropped_lines_finishes(spark):
    line = "This line of more than forty characters is on many pages."
    text = "\n".join(f"{i}\n{line}" for i in range(100_000))
    docs = spark.createDataFrame([(i, text if i == 0 else line) for i in range(5)], "doc_id bigint, text string")
    found = drop_repeated_lines(docs).where("doc_id = 0").first()
    assert found["text"] == "\n".join(map(str, range(100_000))) and found["n_dropped"] == 100_000


def test_runs_hold_new_keys_and_are_merged_by_level(spark):
    index = LineIndex()
    for i in range(9):
        index.add(spark.createDataFrame([(i, 1, 1), (i, 1, 1), (i, 10 + i, 0)], "doc_id bigint, hash bigint, check int"))
    assert [len(level) for level in index.levels] == [1, 2]
    new = sorted(r["hash"] for level in index.levels for run in level for r in run.df.where("not known").collect())
    assert new == [1, *range(10, 19)]
    assert [tuple(r) for r in index.frequent().collect()] == [(1, 1, 9, 8)]
