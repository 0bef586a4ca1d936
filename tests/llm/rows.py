"""Small made-up documents with the odd cases every corpus operator must bear."""

from __future__ import annotations

import random

#: Columns named like those that operators use themselves.
COLUMNS = "doc_id long, text string, document string, key long, found string, start int, `fi.eld` int"


def texts() -> dict[int, str | None]:
    """Invented prose with copies, near copies, shared passages, empty and very long texts."""
    pick = random.Random(5)
    vocabulary = ["the", "of", "and", "is"] * 8 + ["".join(pick.choices("abcdeéßo", k=pick.randint(2, 12))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage = prose(45)
    out: dict[int, str | None] = {i: prose(pick.randint(1, 120)) for i in range(40)}
    for i in range(40, 60):
        out[i] = f"{prose(15)}\n{passage}.  {prose(9)}"
    out |= {60 + i: out[3] for i in range(12)}
    out |= {80 + i: f"{out[4]} {prose(1)}" for i in range(6)}
    return out | {90: None, 91: "", 92: " \n\t ", 93: "One", 94: prose(20_000), 95: "x" * 30_000, 96: "A b\x00c  d"}


def documents(spark):
    rows = [(i, text, "mine", 7, "kept", i, 1) for i, text in texts().items()]
    return spark.createDataFrame([*rows, rows[3]], COLUMNS)  # one row comes twice


def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
