"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, kept string, hits string, n_tokens string, quality string, _first string, _doc string"
_SYLLABLES = "ka lo mi ren tas vu der éli ön shi bra pol".split()


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    text = ["".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + (".\n" if draw.random() < 0.08 else "") for w in text)


def documents() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, a shared passage, nulls, blanks and a long text."""
    base, passage = prose(1), prose(2, 30)
    near = base.split(" ")
    near[60] = "changed"
    rows = [
        (1, base), (2, base), (3, " ".join(near)), (4, prose(3) + passage), (5, passage + " " + prose(4)),
        (6, None), (7, ""), (8, " \t\n"), (9, "x"), (10, "two words"), (11, "same line\n" * 40), (12, "é" * 70),
        (13, "é" * 90), (14, prose(5, 4000)), (15, "#*$%&|<> <|endoftext|> it's 1½  tab\tend"), (None, prose(6)),
    ]
    return [*rows, (9, "x"), (16, prose(5, 4000)[:3000])]


def frame(spark, rows=None):
    """A DataFrame of the rows, with columns whose names clash with those of results."""
    rows = documents() if rows is None else rows
    return spark.createDataFrame([(i, t, "s", "a", "b", "c", "d", "e", "f") for i, t in rows], SCHEMA)
