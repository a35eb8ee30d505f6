"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, source string, lang string, row string"


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Random prose with exact and near copies, shared passages, nulls, blanks and one long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("abcdeéü") for _ in range(draw.randrange(1, 8))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage, long = prose(70), prose(9000)
    rows = [prose(draw.randrange(1, 200)) for _ in range(40)]
    rows += [rows[0], rows[0].upper(), rows[1], passage, f"{prose(30)} {passage} {prose(9)}", f"{passage[:-9]}\n{prose(60)}", long, long + " end"]
    rows += [" ".join(w if i != 100 else "changed" for i, w in enumerate(long.split())), None, "", " \t\n", "!!", "one two", "<|endoftext|> x\x1cy"]
    return [(i, t, draw.choice(["a", "a", "b", None]), "x", "clashing") for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def odd(spark, texts):
    """Repeated rows, a repeated id with another text, and rows with null ids."""
    return spark.createDataFrame([*texts[:5], texts[3], texts[3], (4, "another text", "b", None, None), (None, None, None, None, None), (None, texts[0][1], None, None, None)], COLUMNS)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
