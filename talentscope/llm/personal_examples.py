"""A small labelled table of personal data in its usual forms, made up by rule.

The tagger learns only from the shapes of words, so the words around the data are random
letters. Numbers that are no personal data (dates, prices, versions, keys) are among them.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

EXAMPLES = "text string, spans array<struct<kind: string, start: int, end: int>>"
N_EXAMPLES = 600


def _digits(draw: random.Random, n: int) -> str:
    return "".join(draw.choices("0123456789", k=n))


def _word(draw: random.Random) -> str:
    word = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=draw.randint(1, 12)))
    return word.capitalize() if draw.random() < 0.2 else word


def personal_value(draw: random.Random, kind: str) -> str:
    """One made-up value of a kind."""
    d = _digits
    if kind == "email":
        user = draw.choice([_word(draw), f"{_word(draw)}.{_word(draw)}", f"{_word(draw)}{d(draw, 2)}", f"{_word(draw)}.{d(draw, 2)}"])
        return f"{user}@{draw.choice(['', 'mail' + d(draw, 1) + '.'])}{_word(draw)}.{draw.choice(['com', 'org', 'de', 'co.uk'])}"
    if kind == "ip":
        return ".".join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == "card":
        gap = draw.choice(["", "", "", " ", "-"])
        return gap.join(d(draw, 4) for _ in range(4))
    area, local = d(draw, 3), f"{d(draw, 3)}-{d(draw, 4)}"
    return draw.choice([f"+{d(draw, 1)} ({area}) {local}", f"({area}) {local}", f"{area}-{local}", f"+{d(draw, 2)} {d(draw, 2)} {d(draw, 7)}"])


def other_number(draw: random.Random) -> str:
    """A number that names nobody."""
    d = _digits
    year = str(draw.randint(1900, 2040))
    return draw.choice(
        [
            year, f"{year}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", f"{draw.randint(1, 28)}.{draw.randint(1, 12)}.{year}",
            f"{year}-{year}", f"{draw.randint(0, 23)}:{d(draw, 2)}", f"{d(draw, 1)}.{d(draw, 1)}", f"{d(draw, 1)}.{d(draw, 1)}.{d(draw, 2)}",
            f"{d(draw, 1)},{d(draw, 3)}.{d(draw, 2)}", f"{d(draw, 2)}%", d(draw, draw.randint(1, 8)), d(draw, draw.randint(20, 30)),
            f"\n{d(draw, 1)}.", f'"{draw.randbytes(20).hex()}"', f"({year})", f"#{d(draw, 5)}",
        ]
    )


def labelled_examples(spark: SparkSession, n: int = N_EXAMPLES, seed: int = 5) -> DataFrame:
    """n made-up texts with the spans of their personal data: kind, start and end in characters."""
    draw, rows = random.Random(seed), []
    for _ in range(n):
        text, spans = "", []
        for _ in range(draw.randint(2, 5)):
            text += "".join(_word(draw) + draw.choice([" ", " ", " ", ", ", ". ", "\n", " | "]) for _ in range(draw.randint(0, 3)))
            if draw.random() < 0.4:
                text += other_number(draw) + draw.choice([" ", ", ", ". ", "\n"])
                continue
            for _ in range(draw.choice([1, 1, 2])):  # two in a row have one space between them
                kind = draw.choice(["email", "ip", "card", "phone"])
                value = personal_value(draw, kind)
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + " "
            text = text[:-1] + draw.choice([" ", " ", ". ", ", ", "\n", "*** ", " | "])
        rows.append((text, spans))
    return spark.createDataFrame(rows, EXAMPLES)
