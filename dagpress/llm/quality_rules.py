"""Quality rules: a threshold table compiled into one projection over whole texts.

Every measure is built from Spark's own functions, so rules run inside the scan's tasks
and move nothing.  Intermediate arrays are bound with ``let``, as an expression named
twice would be computed twice, and inside a lambda once per element.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 5  # words

# Frequent function words by language.  A text may quote another language, so all count in each.
STOP_WORDS = {
    "en": "the of and to in that was it for is on with as by at be this from or are",
    "de": "der die das und zu den von mit ist des auf für nicht ein eine im dem sich",
    "fr": "le la les de et un une du en que est pour dans au pas sur plus par avec",
    "es": "el los las y una por con no para su al lo como más",
}


@dataclass(frozen=True)
class Rule:
    """Keep texts whose ``measure`` lies between ``least`` and ``most`` (either may be None).
    A measure that is null for a text does not apply to it."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    Rule("n_words", least=10),
    Rule("repeat_word_ratio", most=0.20),
    Rule("symbol_ratio", most=0.05),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.50),
    Rule("mean_word_length", least=2, most=20),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of other characters than ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text has twice or more.

    Windows are told apart by 64-bit hashes.  Texts without a repeated window, most of
    them, stop after a distinct count; in others sorting brings equal windows together,
    and the repeated ones cover ``window`` words each, less their overlap with the next."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs: Column) -> Column:
            equal = lambda i, j: F.get(pairs, i)["h"] == F.get(pairs, j)["h"]
            marked = F.filter(
                F.transform(
                    pairs,
                    lambda pair, i: F.when(
                        F.coalesce(equal(i, i - 1), F.lit(False)) | F.coalesce(equal(i, i + 1), F.lit(False)),
                        pair["i"],
                    ),
                ),
                lambda start: start.isNotNull(),
            )
            return let(
                F.sort_array(marked),
                lambda starts: F.aggregate(
                    starts,
                    F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                    lambda s, start: F.struct(
                        (s["n"] + F.least(F.lit(window), start - s["last"])).alias("n"), start.alias("last")
                    ),
                )["n"],
            )

        return let(pairs, twice)

    def of(words: Column) -> Column:
        last = F.size(words) - window
        window_hash = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window)))
        return F.when(last < 1, 0).otherwise(
            let(
                F.transform(F.sequence(F.lit(0), last), window_hash),
                lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)),
            )
        )

    return of(words)


def measures(text: Column, language: Column) -> Column:
    """A struct of counts and ratios of a text; a null text has no words and all zeros.

    ``stop_word_ratio`` is null where no list of stop words exists for ``language``, a code
    such as ``en`` or ``en-GB``, or where that is null."""
    text = F.coalesce(text, F.lit(""))
    listed = F.lower(F.split(language, "[-_]")[0]).isin(*STOP_WORDS)
    known_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    long = lambda c, name: c.cast("long").alias(name)

    def counts(words: Column) -> Column:
        joined = F.length(F.array_join(words, ""))
        stop_words = F.size(F.filter(words, lambda word: F.lower(word).isin(known_words)))
        return F.struct(
            long(F.size(words), "n_words"),
            long(joined, "word_chars"),
            long(repeated_words(words), "n_repeat_words"),
            long(stop_words, "n_stop_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = let(
        lines,
        lambda lines: F.struct(
            long(F.size(lines), "n_lines"),
            long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines"),
        ),
    )
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    ratio = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

    def all_measures(found: Column) -> Column:
        words, lines = found["words"], found["lines"]
        return F.struct(
            *(words[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")),
            *(lines[c].alias(c) for c in ("n_lines", "n_dup_lines")),
            found["symbols"].alias("n_symbols"),
            ratio(words["n_repeat_words"], words["n_words"]).alias("repeat_word_ratio"),
            # One is added, so that a short text may do without stop words.
            F.when(listed, ratio(words["n_stop_words"] + 1, words["n_words"] + 1)).alias("stop_word_ratio"),
            ratio(found["symbols"], words["word_chars"]).alias("symbol_ratio"),
            ratio(lines["n_dup_lines"], lines["n_lines"]).alias("dup_line_ratio"),
            ratio(words["word_chars"], words["n_words"]).alias("mean_word_length"),
        )

    return let(
        F.struct(
            let(words_of(text), counts).alias("words"), line_counts.alias("lines"), long(symbols, "symbols")
        ),
        all_measures,
    )


def passes(found: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Whether measures meet every rule; no rules let all texts pass."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= F.coalesce(found[rule.measure] >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict &= F.coalesce(found[rule.measure] <= rule.most, F.lit(True))
    return verdict


def with_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    text: str = "text",
    into: str = "quality",
    language: str = "lang",
) -> DataFrame:
    """``docs`` with struct ``into``: all measures and ``kept``, the rules' verdict.

    Stop words are judged only in languages that have a list; without a column ``language``
    they are not judged.  All rows stay, repeats included; an existing column ``into`` is
    replaced."""
    spoken = F.col(language) if language in docs.columns else F.lit(None).cast("string")
    judged = let(
        measures(F.col(text), spoken),
        lambda found: F.struct(found.alias("measures"), passes(found, rules).alias("kept")),
    )
    return docs.withColumn(into, judged)
