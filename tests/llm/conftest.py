"""Small made-up documents that every operator must cope with."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, label string, _plain string"
VOWELS = {"xx": "aeo", "yy": "iuy"}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented words, spelled in the manner of one of two invented languages."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice("bdgklmnprst") + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    """Ordinary, odd and very long texts by id."""
    made: dict[int | None, str | None] = {k: prose("xx" if k % 2 else "yy", 30 + k, k) for k in range(1, 41)}
    made[50] = made[7]
    made[51] = made[7].upper() + "  "
    made[52] = made[9] + " " + prose("xx", 2, 99)
    made[53], made[54], made[55], made[56] = None, "", " \n\t ", "1234 ###"
    made[57] = prose("xx", 30_000, 57)
    made[58] = " café 中文　<|endoftext|> don't  \U0001f600\n\n x" + "a" * 5000
    made[None] = prose("yy", 40, 3)
    return made


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves, and one row given twice."""
    rows = [(k, t, "xx" if k and k % 2 else "yy", f"s{(k or 0) % 3}" if k != 5 else None, 1, "i", "r", "l", "p") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("false")
