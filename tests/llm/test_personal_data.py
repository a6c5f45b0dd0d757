"""Personal data search against plain patterns, and the tagger against enumeration and held-out examples.

All names, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from talentscope.llm import personal_data, personal_examples, tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", match[0])]
            luhn = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))) % 10 == 0
            right = {
                "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((match.start(), number, match.end()))
    return sorted(found)


@pytest.fixture(scope="module")
def learned(spark):
    return personal_data.train_tagger(personal_examples.labelled_examples(spark))


def test_patterns_find_what_plain_ones_do():
    draw = random.Random(2)
    parts = ["a@b.c", "@", ".", "-", "+1", "4111 1111 1111 1111", "12", "255.1.2.3", "007", " ", "é", "x", "@b-c.de", "+", "(", ")", "\n", "0000000000000000", "_%"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert sorted(personal_data.pattern_spans(text)) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 2_000_000, "1" * 2_000_000, "a@" * 500_000, "1." * 500_000, "+1 " * 300_000, "(1) " * 200_000])
def test_long_runs_take_little_time(learned, text):
    assert len(personal_data.all_spans([text], learned)) == 1


def test_best_tags_are_those_of_all_sequences():
    draw = np.random.default_rng(1)
    chain = tagger.Chain(draw.normal(size=(6, 3)), draw.normal(size=(3, 3)), np.array([0.0, 0.5, tagger.NEVER]))
    lengths = np.array([4, 1, 3, 5, 1])
    features = draw.integers(0, 6, (lengths.sum(), 2))
    found, at = chain.tags(features, lengths), 0
    for length in lengths:
        scores = chain.weights[features[at : at + length]].sum(axis=1)
        best = max(
            itertools.product(range(3), repeat=int(length)),
            key=lambda tags: chain.first[tags[0]] + sum(scores[i, t] for i, t in enumerate(tags)) + sum(chain.moves[a, b] for a, b in itertools.pairwise(tags)),
        )
        assert tuple(found[at : at + length]) == best
        at += length


def test_tagger_on_held_out_examples(spark, learned):
    hits = wanted = found = 0
    for row in personal_examples.labelled_examples(spark, 400, seed=77).collect():
        truth = {(span.start, personal_data.KINDS.index(span.kind), span.end) for span in row.spans}
        spans = set(personal_data.tagged_spans(row.text, learned))
        hits, wanted, found = hits + len(truth & spans), wanted + len(truth), found + len(spans)
    assert hits / wanted > 0.97 and hits / found > 0.97


def test_report_of_odd_documents(spark):
    two_cards = "paid 4111111111111111 5500005555555559 there"
    texts = [
        None, "", " \n", "é write to ann.lee@mail.example.com, or 10.0.0.1", two_cards, "call (017) 555-7713 now", "In 2019, version 2.0.",
        "word " * 300_000 + "+1 (017) 555-7713", "",
    ]
    rows = [(None if i == 8 else i, text, 1, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, start int, kind string")
    found = personal_data.personal_data_report(docs, personal_examples.labelled_examples(spark)).collect()
    assert len(found) == 10
    for row in found:
        text = (texts[row.doc_id] if row.doc_id is not None else None) or ""
        spans = plain_spans(text)
        listed = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in spans) for k in range(4)]
    spans = {row.doc_id: row.spans for row in found}
    assert spans[4] == "card:5:21,card:22:38" and spans[5] == "phone:5:19" and spans[6] == spans[0] == ""
    assert spans[3] == "email:11:35,ip:40:48" and spans[7] == "phone:1500000:1500017"
    nobody = personal_data.personal_data_report(docs.limit(0), personal_examples.labelled_examples(spark, 0))
    assert nobody.count() == 0
