"""Small texts for the corpus operators: invented words, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, word string, key int, id string, n long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3
                    else "".join(rng.choices("abcdeilmnorstu", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Plain, copied, edited, stitched, long, empty and missing texts, and a missing id."""
    rng = random.Random(7)
    plain = [sentence(rng, rng.randint(20, 90)) for _ in range(40)]
    words = plain[3].split()
    edited = [" ".join(w if i != at else "changed" for i, w in enumerate(words)) for at in range(0, len(words), 7)]
    shared = sentence(rng, 30)
    rows = plain + plain[:4] + edited + [f"{plain[5][:40]} {shared} end", f"Other {shared} {plain[6]}",
                                         sentence(rng, 6000), "Ünïcode éé ñ", "one two", "ONE  two", "a", "", " \n\t", None, None]
    return [(i, t) for i, t in enumerate(rows)] + [(len(rows), rows[0]), (None, plain[9])]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table whose other columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "w", 1, "x", 2) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
