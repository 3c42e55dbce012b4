"""Toxic documents, scored by a weighted finite-state grammar of clauses.

Words belong to classes: insults, threats, targets, negations and verbs of
reported speech.  Small transducers read a clause's classes in order - one for
the attack, one for its target, one for negation before it, one for a reporting
verb before it.  They are composed: all read in step, and at the end of the
clause their states together name its kind, such as an aimed insult or a
reported one.  Each kind has a chance of making its document toxic: from the
start an aimed insult weighs more than a lone word, and a denied or a reported
one less.  A document's score is the chance that at least one of its matched
clauses makes it toxic; isolated words of the other classes count for nothing.

What is learned from labels: further insults, as word stems that toxic documents
use in several contexts and others don't, and the chance of each kind of
clause.  The contexts count, since copies of one toxic document share all its
words.  The clauses of a toxic document share the blame for it by their chances,
so a denied insult beside a direct one takes little of it.  Up to ``SAMPLE``
documents of each label are used.

Null and empty texts score 0.  Without labels only the listed words count.  An
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.labelled import held_out, training_sample
from gridiron.llm.staging import Stage
from gridiron.llm.textblocks import Words, blocks, scan
from gridiron.sources.tables import read_table

SAMPLE = 4_000  # labelled documents of each label that are learned from
MIN_CONTEXTS, MIN_DOCS = 4, 3  # different words before a stem, and toxic documents with it
USES = 2  # most contexts for each document that count as evidence
MIN_PURITY = 0.98  # toxic documents' share of a stem's use
MAX_CHANCE = 1.0  # expected number of stems that get in by chance
TOXIC_SCORE = 0.3

#: Words of each class, besides the learned insults, in English, German, French
#: and Spanish.
CUES = {
    "insult": "idiot moron stupid dumb fool imbecile loser trash garbage scum worthless pathetic disgusting clown jerk pig "
              "dumm dummkopf abschaum versager trottel imbécile crétin ordure minable estúpido imbécil basura escoria payaso",
    "threat": "kill hurt destroy murder beat strangle töten umbringen verprügeln tuer frapper matar golpear",
    "target": "you your yourself they them du dich dein euch sie tu toi vous votre tú te usted ustedes",
    "negation": "not never no nobody isn aren nicht nie kein keine pas jamais aucun nunca jamás ningún",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

#: Stems are word beginnings of so many bytes; 0 is the whole word.
STEM_BYTES = (0, 4, 5, 6, 7, 8)

#: ``(state, class): next state`` of each transducer.  Other classes leave the
#: state as it is.
TRANSDUCERS = (
    {("", "insult"): "insult", ("", "threat"): "threat", ("threat", "insult"): "insult"},
    {("", "target"): "aimed"},
    {("", "negation"): "denying", ("denying", "insult"): "denied", ("denying", "threat"): "denied",
     ("", "insult"): "meant", ("", "threat"): "meant"},
    {("", "report"): "reporting", ("reporting", "insult"): "reported", ("reporting", "threat"): "reported",
     ("", "insult"): "own", ("", "threat"): "own"},
)

#: Chance that an aimed clause makes its document toxic, before any is seen, what
#: other states leave of it, and how many clauses that counts for.
PRIOR = {"insult": 0.6, "threat": 0.1}
WEAKENED = {"": 0.6, "denied": 0.25, "reported": 0.4}
PRIOR_WEIGHT = 2.0
ROUNDS = 50  # of sharing the blame

_LETTERS = np.ones(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_CLAUSE_ENDS = np.zeros(256, bool)
_CLAUSE_ENDS[list(b".!?;\n")] = True


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    return scan(data, bounds, _LETTERS)


def _cue_hashes() -> dict[str, np.ndarray]:
    found = {}
    for name, words in CUES.items():
        data = np.frombuffer(words.encode(), np.uint8)
        found[name] = np.sort(_words(data, np.array([0, len(data)])).hash)
    return found


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _stems(words: Words, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that have such a stem, and the stems' hashes."""
    if not n_bytes:
        return np.arange(len(words.hash)), words.hash
    stop = np.minimum(words.start + n_bytes, len(words.data) - 1)
    whole = (words.end - words.start > n_bytes) & (words.data[stop] & 0xC0 != 0x80)
    return np.flatnonzero(whole), words.head_hash(n_bytes)[whole]


def prior(kind: tuple) -> float:
    """Chance that a clause of this kind makes its document toxic, without labels."""
    return PRIOR[kind[0]] * float(np.prod([WEAKENED.get(state, 1.0) for state in kind[1:]]))


def shared_blame(uses: np.ndarray, toxic: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Chance of each kind of clause, by expectation maximization from ``start``.

    ``uses`` has a row for each document and a column for each kind, ``toxic`` a 1
    for each toxic document.
    """
    chance = start
    for _ in range(ROUNDS):
        score = 1 - np.exp(uses @ np.log1p(-chance))
        blame = (toxic / np.maximum(score, 1e-9)) @ uses * chance
        chance = np.minimum(0.99, (blame + PRIOR_WEIGHT * start) / (uses.sum(axis=0) + PRIOR_WEIGHT))
    return chance


@dataclass
class Grammar:
    """Sorted hashes of insult stems by length, and the chance of each kind of
    clause."""

    stems: dict[int, np.ndarray]
    chance: dict[tuple, float]

    def clauses(self, data: np.ndarray, bounds: np.ndarray) -> list[Counter]:
        """Matched kinds of clauses in each text."""
        words = _words(data, bounds)
        insult = np.zeros(len(words.hash), bool)
        for n_bytes, known in self.stems.items():
            place, stem = _stems(words, n_bytes)
            insult[place[_in(stem, known)]] = True
        kinds = {name: _in(words.hash, known) for name, known in _cue_hashes().items()}
        kinds["insult"] |= insult
        clause = np.concatenate(([0], np.cumsum(_CLAUSE_ENDS[data])))[words.start] + words.row
        attacked = np.unique(clause[kinds["insult"] | kinds["threat"]])
        found = [Counter() for _ in range(len(bounds) - 1)]
        names = np.full(len(words.hash), "", object)
        for name, here in kinds.items():
            names[here] = name
        events = np.flatnonzero((names != "") & _in(clause, attacked))
        state, last = None, None
        for place in events.tolist():
            if (at := (words.row[place], clause[place])) != last:
                if last:
                    found[last[0]][state] += 1
                state, last = ("",) * len(TRANSDUCERS), at
            state = tuple(step.get((s, names[place]), s) for step, s in zip(TRANSDUCERS, state))
        if last:
            found[last[0]][state] += 1
        return found

    def score(self, clauses: Counter) -> float:
        clean = 1.0
        for kind, n in clauses.items():
            clean *= (1 - self.chance.get(kind, prior(kind))) ** n
        return 1 - clean


def _toxic_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stem once for each document and word before it."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for lo, data, bounds in blocks(batch.column(1)):
            words = _words(data, bounds)
            before = np.concatenate((words.hash[:1], words.hash[:-1]))
            for n_bytes in STEM_BYTES:
                place, stem = _stems(words, n_bytes)
                yield pa.record_batch({
                    "n_bytes": np.full(len(place), n_bytes), "stem": stem.view(np.int64),
                    "before": before[place].view(np.int64), "doc_id": ids[lo + words.row[place]]})


def _clean_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stem once for each document."""
    for batch in batches:
        for _, data, bounds in blocks(batch.column(0)):
            words = _words(data, bounds)
            for n_bytes in STEM_BYTES:
                place, stem = _stems(words, n_bytes)
                order = np.lexsort((stem, words.row[place]))
                row, stem = words.row[place][order], stem[order]
                new = np.ones(len(stem), bool)
                new[1:] = (row[1:] != row[:-1]) | (stem[1:] != stem[:-1])
                yield pa.record_batch({"n_bytes": np.full(int(new.sum()), n_bytes), "stem": stem[new].view(np.int64)})


def _by_length(rows: list) -> dict[int, np.ndarray]:
    found: dict[int, list[int]] = {}
    for row in rows:
        found.setdefault(row["n_bytes"], []).append(row["stem"])
    return {n: np.sort(np.array(stems, np.int64).view(np.uint64)) for n, stems in found.items()}


def _tells(toxic: Column, clean: Column, all_toxic: int, all_clean: int, tested: int) -> Column:
    """Whether a stem used so often in toxic and clean documents marks toxic ones,
    and not by chance, though ``tested`` stems were looked at."""
    rate, other = toxic / all_toxic, (clean + 0.5) / all_clean
    usual, here = all_toxic / (all_toxic + all_clean), toxic / (toxic + clean)
    surprise = toxic * F.log(here / usual) + F.when(clean > 0, clean * F.log((1 - here) / (1 - usual))).otherwise(0.0)
    return (rate >= MIN_PURITY * (rate + other)) & (surprise >= float(np.log(max(1, tested) / MAX_CHANCE)))


def learn(sample: DataFrame) -> Grammar:
    """A grammar from ``doc_id, text, label`` rows, label 1 being toxic."""
    sample = Stage(sample, "toxicity-sample").df
    toxic, clean = sample.where("label = 1"), sample.where("label = 0")
    used = (toxic.select("doc_id", "text").mapInArrow(_toxic_stems, "n_bytes bigint, stem bigint, before bigint, doc_id bigint")
            .groupBy("n_bytes", "stem").agg(F.countDistinct("before").alias("contexts"), F.countDistinct("doc_id").alias("docs"))
            .where((F.col("contexts") >= MIN_CONTEXTS) & (F.col("docs") >= MIN_DOCS)))
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if counts.get(0) and counts.get(1):
        used = Stage(used, "toxic-stems").df
        elsewhere = clean.select("text").mapInArrow(_clean_stems, "n_bytes bigint, stem bigint").groupBy("n_bytes", "stem").count()
        used = used.join(elsewhere, ["n_bytes", "stem"], "left").where(_tells(
            F.least("contexts", USES * F.col("docs")), F.coalesce("count", F.lit(0)), counts[1], counts[0], used.count()))
    grammar = Grammar(_by_length(used.select("n_bytes", "stem").collect()), {})

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, bounds in blocks(batch.column(0)):
                rows = [(lo + i, list(kind), n) for i, found in enumerate(grammar.clauses(data, bounds)) for kind, n in found.items()]
                row, kind, n = zip(*rows) if rows else ((), (), ())
                part = batch.take(pa.array(row, pa.int64()))
                yield pa.record_batch({"doc_id": part.column(1), "label": part.column(2),
                                       "kind": pa.array(kind, pa.list_(pa.string())), "n": pa.array(n, pa.int64())})

    # a few rows for each document of the sample
    seen = sample.select("text", F.col("doc_id").cast("bigint"), F.col("label").cast("int")).mapInArrow(
        matched, "doc_id bigint, label int, kind array<string>, n bigint").collect()
    if seen:
        docs, kinds = sorted({(r["doc_id"], r["label"]) for r in seen}), sorted({tuple(r["kind"]) for r in seen})
        row, column = {d: i for i, d in enumerate(docs)}, {k: i for i, k in enumerate(kinds)}
        uses = np.zeros((len(docs), len(kinds)))
        for r in seen:
            uses[row[r["doc_id"], r["label"]], column[tuple(r["kind"])]] += r["n"]
        chance = shared_blame(uses, np.array([label for _, label in docs], float), np.array([prior(k) for k in kinds]))
        grammar.chance.update(zip(kinds, chance.tolist()))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``predicted``, 0 or 1, of ``docs``.
    Nothing but the texts is scored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [grammar.score(found) for _, data, bounds in blocks(batch.column(1)) for found in grammar.clauses(data, bounds)]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(scores, pa.float64())})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scored = docs.mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each row of ``documents``; a quarter is held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held = held_out(4, 2)
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"])
    grammar = learn(training_sample(docs, labels, "toxic", held, SAMPLE))
    scored = score_toxicity(docs, grammar)
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")
