"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is a trie of words and word stems that labelled toxic texts share and clean ones lack.
A Levenshtein automaton runs over it: its states are trie nodes with the number of edits so far, so
one pass over a word finds all terms within reach. Around each hit a window of words tells a
quotation or a report from an abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import doc_texts
from parcelframe.llm.labelled import held_out, labelled_sample

SAMPLE_ROWS = 20_000
END = "$"  # ends a whole word in the lexicon; an entry without it is a stem
FUZZY_LENGTH = 5
WINDOW = 8
MISSPELLED, QUOTED = 0.8, 0.25
_QUOTES = re.compile(r"[\"“”„«»]")
# Words that report what somebody else said, in English, German, French and Spanish.
REPORTING = frozenset("""said says called calls wrote quoted quote term word sagte nannte schrieb zitat wort
                      dit appelle écrit citation mot dijo llamó escribió cita palabra""".split())
_PARTS = re.compile(r"[^\W_]+(?:[^\w\s][^\W_]+)*")


class LexiconAutomaton:
    """Terms of a lexicon within one edit of a word, found in one pass over the word.

    Terms of fewer than :data:`FUZZY_LENGTH` letters must match exactly. States and transitions are
    built when they are first needed and kept.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.fuzzy: dict[int, bool] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.fuzzy[node] = len(term.rstrip(END)) >= FUZZY_LENGTH
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.best: dict[frozenset, int] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes that are reached by leaving out a letter of a term."""
        left_out = {(child, 1) for node, edits in state if not edits
                    for letter, child in self.children[node].items() if letter != END}
        return frozenset(state | {(node, edits) for node, edits in left_out if (node, 0) not in state})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits and letter != END:
                reached.add((node, 1))
                reached |= {(child, 1) for other, child in self.children[node].items() if other != END}
        return self._closed(reached)

    def _edits(self, state: frozenset) -> int:
        """The fewest edits with which the state has reached the end of a term, or 2."""
        return min((edits for node, edits in state if node in self.fuzzy and (self.fuzzy[node] or not edits)), default=2)

    def edits(self, word: str) -> int:
        """0 for a term of the lexicon, 1 for a misspelled one, 2 for any other word."""
        state, best = self.start, 2
        for letter in word + END:
            key = (state, letter)
            if key not in self.steps:
                self.steps[key] = new = self._step(state, letter)
                self.best[new] = self._edits(new)
            state = self.steps[key]
            best = min(best, self.best[state])
            if not state or not best:
                break
        return best


class Strengths(dict):
    """The strength of every word met so far: 1 for a term, less for a misspelled one, 0 for others."""

    def __init__(self, automaton: LexiconAutomaton, harmless: frozenset[str], limit: int = 500_000):
        super().__init__()
        self.automaton, self.harmless, self.limit = automaton, harmless, limit

    def __missing__(self, word: str) -> float:
        if len(self) > self.limit:
            self.clear()
        edits = min((self.automaton.edits(part) for part in _PARTS.findall(word) if part not in self.harmless), default=2)
        self[word] = strength = (1.0, MISSPELLED, 0.0)[edits]
        return strength


@dataclass
class ToxicityModel:
    """The lexicon, near misses that clean texts use, and the weights of the evidence."""

    terms: list[str]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 8.0, 0.0]))

    def strengths(self) -> Strengths:
        return Strengths(LexiconAutomaton(self.terms), self.harmless)


def quoted(words: list[str], at: int) -> bool:
    """Whether the word stands between quotation marks or beside a reporting word."""
    before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
    opened = len(_QUOTES.findall(" ".join([*before, words[at][:1]]))) % 2
    return bool(opened and _QUOTES.search(" ".join([words[at][1:], *after]))) or any(w.strip(".,:;\"") in REPORTING for w in before)


def evidence(text: str | None, strengths: Strengths) -> list[float]:
    """The strongest single hit and the log of the sum of all hits, weaker where they are quoted."""
    words = (text or "").lower().split()
    hits = {w for w in set(words) if strengths[w]}
    if not hits:
        return [0.0, 0.0]
    found = [strengths[w] * (QUOTED if quoted(words, i) else 1.0) for i, w in enumerate(words) if w in hits]
    return [max(found), float(np.log1p(sum(found)))]


def learn_lexicon(sample: DataFrame, purity: float = 0.95, support: int = 5, common: float = 0.1) -> list[str]:
    """Words and stems that toxic texts share and clean texts lack.

    Candidates are the prefixes of words, and whole words, in at least ``support`` toxic texts. Those
    in the share ``common`` of all toxic texts are terms. Of the others, the one that covers most of
    the texts without a term is taken first, then the one that covers most of the rest. So the other
    words of a toxic text that was copied many times add nothing and stay out.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 3))
    pairs = sample.select(F.xxhash64("text").alias("doc"), "label", F.explode(words).alias("word")).distinct()
    prefixes = F.explode(F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(15)) + 1),
                                     lambda n: F.substring(F.concat("word", F.lit(END)), F.lit(1), n)))
    counts = (pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
              .select(prefixes.alias("term"), "toxic", "n").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
              .where((F.col("toxic") >= support) & (F.col("toxic") >= purity * F.col("n"))).select("term"))
    covered = (pairs.where("label = 1").select("doc", prefixes.alias("term")).join(counts, "term")
               .groupBy("term").agg(F.collect_set("doc").alias("docs")).toPandas())
    open_ = {t: set(d) for t, d in zip(covered["term"], covered["docs"])}
    texts, terms = set().union(*open_.values()), []
    for term in sorted(open_, key=len, reverse=True):
        same = any(t.startswith(term) and len(open_[t]) >= purity * len(open_[term]) for t in terms)
        if len(open_[term]) >= common * len(texts) and not same:
            terms.append(term)
    found = set().union(*(open_[t] for t in terms))
    open_ = {t: d - found for t, d in open_.items()}
    while open_:
        best = max(open_, key=lambda t: (len(open_[t]), len(t), t))
        gone = open_[best]
        if len(gone) < support:
            break
        terms.append(best)
        open_ = {t: d - gone for t, d in open_.items() if t != best and len(d) >= support}
    return terms


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of a logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample_rows`` labelled training documents.

    Without labelled toxic documents the lexicon is empty and no text is toxic.
    """
    sample = labelled_sample(spark, docs, labels, label, sample_rows)
    model = ToxicityModel(learn_lexicon(sample))
    if not model.terms:
        return model

    def near_misses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(model.terms)
        for batch in batches:
            words = {part for t in batch["text"] for w in set(t.lower().split()) for part in _PARTS.findall(w)}
            yield pd.DataFrame({"word": [w for w in words if automaton.edits(w) == 1]}, dtype=str)

    model.harmless = frozenset(sample.where("label = 0").select("text").mapInPandas(near_misses, "word string")
                               .distinct().toPandas()["word"])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strengths = model.strengths()
        for batch in batches:
            yield pd.DataFrame({"x": [evidence(t, strengths) for t in batch["text"]], "label": batch["label"]})

    rows = sample.mapInPandas(weigh, "x array<double>, label int").toPandas()
    model.weights = fit_logistic(np.array(rows["x"].tolist()), rows["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row: how likely its text is toxic.

    A null text is scored as an empty one. Equal texts get equal scores; only the text is an input.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strengths = model.strengths()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                x = np.array([[1.0, *evidence(t, strengths)] for t in rows["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(1 / (1 + np.exp(-x @ model.weights)))],
                                                 names=["doc_id", "score"])

    return (doc_texts(docs).mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as toxic; all columns stay."""
    toxic = score_toxicity(docs, fit_toxicity(spark, docs, labels)).where("predicted = 1").select(F.col("doc_id").alias("toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")
