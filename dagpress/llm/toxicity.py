"""Toxicity scores that see through disguised spelling.

A noisy channel stands between a word and how it is written: letters become look-alike
digits and symbols, repeat, or are set apart.  For each suspicious word a Viterbi search
over the lattice of possible letters finds the most likely original under a character
trigram model.  Texts are scored by the strongest evidence among their words, written and
restored: character n-grams that toxic training texts have far more often than others.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from dagpress.session import durable

# Letters that a digit or symbol may be written for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = frozenset(".-_*~'​")
TRAINING_ROWS = 10_000  # labelled rows that a model learns from, at most
WORDS_AT_ONCE = 200_000  # distinct words that a task holds while it counts letters
GRAM = 5
LEAST_TEXTS = 3  # toxic texts that an n-gram must occur in
LEAST_SHARE = 0.005  # of all toxic texts that it must occur in, too
_SUSPICIOUS = re.compile(r"[^\W\d_].*[\d@$!|+(€£.\-_*~'​]|[\d@$!|+(€£].*[^\W\d_]|(.)\1\1", re.S).search
_SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)").finditer
_CLOSING = ".,!?;:\"')("


@dataclass
class Letters:
    """A character trigram model with additive smoothing."""

    trigrams: dict[str, int]
    pairs: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for gram, n in self.trigrams.items():
            self.pairs[gram[:2]] = self.pairs.get(gram[:2], 0) + n

    def cost(self, before: str, letter: str) -> float:
        return math.log((self.pairs.get(before, 0) + 20) / (self.trigrams.get(before + letter, 0) + 0.5))

    def restore(self, written: str) -> str:
        """The most likely word behind ``written``, by Viterbi search."""
        best: dict[str, tuple[float, str]] = {"^^": (0.0, "")}
        at = 0
        while at < len(written):
            sign, run = written[at], 1
            while at + run < len(written) and written[at + run] == sign:
                run += 1
            letters = LOOK_ALIKES.get(sign, "")
            if sign in SEPARATORS:
                arcs = [("", 0.5)]
            else:
                arcs = [(letter * n, 0.7 * n) for letter in letters for n in {1, min(run, 2)}]
                # A letter stays; what repeats three times or more may be meant once or twice.
                arcs += [(sign * n, 3.0 * bool(letters)) for n in ({1, 2} if run > 2 else {run})]
            following: dict[str, tuple[float, str]] = {}
            for state, (cost, word) in best.items():
                for letters, price in arcs:
                    total, last = cost + price, state
                    for letter in letters:
                        total += self.cost(last, letter)
                        last = last[1] + letter
                    if last not in following or total < following[last][0]:
                        following[last] = (total, word + letters)
            best = following
            at += run
        return min(best.values())[1]


@dataclass
class Model:
    letters: Letters
    evidence: dict[int, float]  # log odds of n-grams, by hash
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self) -> None:
        self._of_word: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_of_word": {}}

    def word(self, written: str) -> float:
        """The strongest evidence in a word, as written or restored."""
        return max((self.evidence.get(g, 0.0) for g in word_grams(written, self.letters)), default=0.0)

    def evidence_of(self, text: str | None) -> float:
        """The mean of a text's two strongest words, by distinct spelling."""
        known = self._of_word
        if len(known) > 1_000_000:
            known.clear()
        top = [0.0, 0.0]
        for word in {*(text or "").split(), *spaced_words(text or "")}:
            value = known.get(word)
            if value is None:
                value = known[word] = self.word(word)
            if value > top[0]:
                top.append(value)
                top.sort()
                del top[0]
        return sum(top) / 2

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * self.evidence_of(text) + self.offset, -30), 30)))


def spaced_words(text: str) -> list[str]:
    """Words written with a space after every letter."""
    return [found[0].replace(" ", "") for found in _SPACED(text)]


def word_grams(written: str, letters: Letters | None) -> set[int]:
    """Hashes of a word's character n-grams, edges marked, with those of its restored form."""
    word = written.lower().strip(_CLOSING)
    forms = {word}
    if letters and _SUSPICIOUS(word):
        forms.add(letters.restore(word))
    return {
        zlib.crc32(marked[i : i + GRAM].encode())
        for marked in (f"^{form}$" for form in forms)
        for i in range(max(1, len(marked) - GRAM + 1))
    }


def _counted(texts: DataFrame, grams) -> DataFrame:
    """Sums of what ``grams(text, label)`` counts; each task adds up before anything moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                total.update(grams(text or "", label))
        yield pa.RecordBatch.from_pydict(
            {"gram": pa.array([str(g) for g, _ in total], pa.string()), "label": pa.array([y for _, y in total], pa.int32()),
             "n": pa.array(total.values(), pa.int64())}
        )

    return texts.mapInArrow(count, "gram string, label int, n long").groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic")
    )


def letter_model(texts: DataFrame) -> Letters:
    """Letter trigrams of every whole text in column ``text``; they need no labels.

    A word counts up to three times per text.  Tasks add up words first, a bounded number at
    a time, as most words come back in many texts.  The driver receives the distinct trigrams."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        words: Counter = Counter()

        def take_apart() -> None:
            for word, n in words.items():
                word = word.strip(_CLOSING)
                if word.isalpha():
                    marked = "^^" + word + "$"
                    for i in range(len(word) + 1):
                        total[marked[i : i + 3]] += n
            words.clear()

        for batch in batches:
            for text in batch[0]:
                found = Counter((text.as_py() or "").lower().split())
                words.update(found.keys())
                for word, n in found.items():
                    if n > 1:
                        words[word] += min(n, 3) - 1
                if len(words) > WORDS_AT_ONCE:
                    take_apart()
        take_apart()
        yield pa.RecordBatch.from_pydict({"gram": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    grams = texts.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return Letters({r.gram: r.n for r in grams.where("n > 1").collect()})


def train(texts: DataFrame, letters: Letters | None = None) -> Model:
    """Learn from a bounded number of rows (text, label); label is 1 for toxic texts.

    ``letters`` restores disguised words (default: those of ``texts``).  The driver receives n-grams that speak for toxicity,
    and one number per row.  Without both labels among the rows every text scores 0.5 or below."""
    texts = durable(texts)
    letters = letters or letter_model(texts)

    seen: dict[str, set[int]] = {}

    def grams_of(word: str) -> set[int]:
        if word not in seen:
            if len(seen) > 200_000:
                seen.clear()
            seen[word] = word_grams(word, letters)
        return seen[word]

    def distinct_grams(text: str, label: int):
        grams = set().union(*map(grams_of, {*text.split(), *spaced_words(text)}))
        return ((g, label) for g in grams)

    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    telling = _counted(texts, distinct_grams).where(F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * toxic))
    evidence = {}
    for row in telling.where(F.col("toxic") / toxic > 2 * (F.col("n") - F.col("toxic")) / max(clean, 1)).collect() if toxic else []:
        in_toxic, in_clean = row.toxic + 0.5, row.n - row.toxic + 0.5
        # Less a standard error, so that rare n-grams don't speak as loud as proven ones.
        odds = math.log(in_toxic / (toxic + 1) / in_clean * (clean + 1)) - math.sqrt(1 / in_toxic + 1 / in_clean)
        if odds > 0:
            evidence[int(row.gram)] = odds
    model = Model(letters, evidence)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"x": pa.array([model.evidence_of(t) for t in batch[0].to_pylist()], pa.float64()), "label": batch[1]}
            )

    points = texts.mapInArrow(pool, "x double, label int").toPandas()
    model.slope, model.offset = fit_line(points["x"].to_numpy(), points["label"].to_numpy(float))
    return model


def fit_line(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, slightly regularised."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - label) + 0.1 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0]), float(weights[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled texts (text, label), chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and label; the larger of several labels
    counts, and null labels don't."""
    chosen = (
        labels.where("label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # A broadcast, as ``rows`` bounds its size.
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")


def toxicity(model: Model, text: Column) -> Column:
    """The model's score of each text, 0 to 1; null counts as empty."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(text.as_py()) for text in batch], pa.float64())

    return score(text)
