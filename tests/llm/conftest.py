"""Small tables with the rows that break careless code."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, ids string, score int"


def prose(seed: int, words: int) -> str:
    """Text made up for the tests from a small vocabulary."""
    rng = random.Random(seed)
    return " ".join(rng.choice("tal") + rng.choice("aeiou") + rng.choice(["n", "rk", "st", "", "l"]) + str(
        rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    return [
        (1, base), (2, base), (3, base + " one more word"), (4, base.upper()), (5, prose(5, 90)),
        (6, None), (7, ""), (8, " \n\t "), (9, "two words"), (10, "two words"), (None, base),
        (11, "café \U0001f642 漢字 'll I'm  x\x1cy z <|endoftext|>\n\n a"), (12, prose(12, 30_000)),
        (5, prose(5, 90)), (13, prose(13, 60) + "\n" + "same line here\n" * 30), (-3, prose(14, 40)),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i == 5 else "en", "s1", None, "extra", "extra", 7) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer_folder():
    import os

    return os.environ["TOKENIZER_DIR"]
