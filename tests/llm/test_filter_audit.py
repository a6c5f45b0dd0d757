"""The filter audit against a chain that is run document by document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from talentscope.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, n long, good string, failed int"


def made_up_documents(n: int) -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    rows = [(0, None, "en"), (1, "", None), (2, " \n", "de"), (3, None, "")]
    for i in range(4, n):
        text = " ".join(draw.choices(words[: draw.choice([30, 400])], k=draw.choice([20, 199, 200, 260])))
        text = text.upper() if draw.random() < 0.2 else text
        rows.append((i, text + draw.choice(["", "", " #", "\té|"]), draw.choice(["en", "de", None])))
    rows += [(n + i, rows[draw.randrange(n)][1], draw.choice(["en", "fr"])) for i in range(n)]
    return rows


def chains_run_one_by_one(rows: list[tuple], good: set[int], toxic: set[int]) -> dict:
    texts, failed = {}, {}
    for doc_id, text, _ in rows:
        texts.setdefault(text or "", []).append(doc_id)
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc_id] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": min(texts[text]) < doc_id,
        }
    found = {}
    for part in {lang or "" for *_, lang in rows}:
        ids, totals = [doc_id for doc_id, _, lang in rows if (lang or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                here = [i for i in left if failed[i][name]]
                left = [i for i in left if not failed[i][name]]
                totals[name] += len(here)
                alone = sum(failed[i][name] and sum(failed[i].values()) == 1 for i in ids)
                missed = sum(failed[i][name] for i in ids) - len(here)
                found[part, "".join(order), step] = [len(left), len(here), missed, alone, len(good & {*here}), len(toxic & {*here})]
        for (_, order, step), row in found.items():
            if _ == part:
                row.append(totals[order[step - 1]])
    return found


def test_audit_matches_chains_run_one_by_one(spark):
    rows = made_up_documents(60)
    docs = spark.createDataFrame([(*row, 1, "x", 0) for row in rows], SCHEMA)
    marks = [(i, [1, 0, None][i % 3], [0, None, 1, 0][i % 4]) for i in range(0, 110, 2)] + [(None, 1, 1), (9999, 1, 1), (0, 1, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *mark in marks if mark[column] == 1} for column in (0, 1))
    found = filter_audit.audit_filters(docs, labels).collect()
    expected = chains_run_one_by_one(rows, good, toxic)
    assert len(found) == len(expected) == 600 * 4
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == expected


def test_rows_without_id_and_repeated_rows(spark):
    """A text's rows without an id come first; repeats of a row are no copies of each other."""
    long = " ".join(f"w{i}" for i in range(250))
    docs = spark.createDataFrame([(None, long, "a"), (1, long, "a"), (2, "x " + long, "a"), (2, "x " + long, "a")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = filter_audit.audit_filters(docs, labels).where("filter_order = 'ABCDE' and step = 5").collect()
    assert [(row.kept, row.removed) for row in last] == [(3, 1)]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
