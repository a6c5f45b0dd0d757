"""Corpus operators against brute force, round trips and held-out labels.

All texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentscope.llm import coder, decontamination, fingerprints, mixing, quality, repeats, similarity, substrings, suffixes, tokens, toxicity, webpages
from talentscope.llm.labels import dealt_parts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, label string"


def made_up_words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and long texts, copies, near copies, shared passages, repeated rows and clashing column names."""
    base, passage = made_up_words(1, 200), made_up_words(2, 70)
    texts = [None, "", " \n\t", "one", "a " * 150, base, base, base.replace(" a", " Zz", 2), base.upper()]
    texts += [made_up_words(10 + i, 40) + " " + passage + "\n" + made_up_words(40 + i, 30) for i in range(4)]
    texts += [made_up_words(99, 6000), "é" * 500, passage]
    found = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", None, i, "x") for i, text in enumerate(texts)]
    return [*found, found[5], (None, made_up_words(7, 60), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def without_repeated_strings(rows):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        expected[doc_id] = len(data), int(gone.sum()), digest(np.frombuffer(data, np.uint8)[~gone].tobytes())
    return expected


def without_repeated_windows(rows):
    seen, expected = {}, {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        words = text.encode().split()
        gone = np.zeros(len(words), bool)
        for start in range(len(words) - 49):
            gone[start : start + 50] |= seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id
        kept = b" ".join(word for word, out in zip(words, gone, strict=True) if not out)
        expected[doc_id] = len(words), int(gone.sum()), digest(kept)
    return expected


def test_repeated_strings_match_brute_force(docs, rows):
    expected = without_repeated_strings(rows)
    for batches in (1, 4):
        found = suffixes.remove_repeated_strings(docs, batches).where("doc_id is not null").collect()
        assert len(found) == len(rows) - 1
        assert {r.doc_id: (r.n_bytes, r.n_removed, digest(bytes(r.kept))) for r in found} == expected


def test_repeated_windows_match_brute_force(docs, rows):
    expected = without_repeated_windows(rows)
    found = substrings.window_removals(docs).where("doc_id is not null").collect()
    assert len(found) == len(rows) - 1
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def test_passage_of_many_documents_is_no_single_group(spark):
    """The runs across the passage's edges differ in each document but have the same few leads."""
    passage = made_up_words(1, 70)
    texts = [f"{made_up_words(100 + i, 45)} {passage} {made_up_words(900 + i, 45)}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    for kind in (substrings.WORD_WINDOWS, suffixes.BYTE_WINDOWS):
        source = repeats.keyed(docs)
        runs = repeats.runs_of(source, kind)
        assert runs.groupBy("lead").count().agg({"count": "max"}).first()[0] <= 100
        windows = repeats.first_windows(source, repeats.compared_runs(runs, kind).where("contested and not repeated"), kind)
        assert windows.where("not repeated").groupBy("value").count().agg({"count": "max"}).first()[0] <= 8
    found = substrings.window_removals(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == without_repeated_windows(enumerate(texts))
    for batches in (1, 4):
        found = suffixes.remove_repeated_strings(docs, batches).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, digest(bytes(r.kept))) for r in found} == without_repeated_strings(enumerate(texts))


def test_similar_documents_match_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {k: min(old, new) if v in (old, new) else v for k, v in group.items()} if old != new else group
    found = similarity.similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}
    kept = similarity.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("text is not null and length(trim(text)) > 3").count() == len({group[k] for k, s in sets.items() if len(s) > 0}) - 1


def test_frequent_prefixes_find_the_same_groups(spark):
    draw = random.Random(3)
    texts = []
    for family in range(4):
        words = made_up_words(family, 120).split()
        for _ in range(12):
            copy = words.copy()
            copy[draw.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    docs = similarity.keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    every = np.ones(similarity.CELLS, bool)
    lists = [set(r.members) for r in similarity.sharing_lists(docs, every).collect()]
    ids = {r.doc_id: r.set_id for r in similarity.described_sets(docs).collect()}
    assert all(any({ids[a], ids[a + 1]} <= members for members in lists) for a in range(0, 48, 2) if ids[a] != ids[a + 1])


def test_fingerprints_estimate_similarity(docs, rows):
    found = fingerprints.fingerprint_documents(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[5].fingerprint == by_id[6].fingerprint == by_id[8].fingerprint
    assert by_id[6].near_next == 1.0 and by_id[1].near_next == 1.0 and by_id[3].near_next == 0.0
    assert by_id[13].n_chars == len(rows[13][1]) and abs(by_id[13].near_edited - 0.5) < 0.12


def test_token_files_round_trip(docs, rows):
    start = 0
    for row in tokens.encode_documents(docs).where("doc_id is not null").dropDuplicates(["doc_id", "n_tokens"]).orderBy("doc_id").collect():
        assert row.n_tokens >= 1 and row.start >= start
        start = row.start
        if not (rows[row.doc_id][1] or "").strip():
            assert (row.n_tokens, row.ids_crc32) == (1, zlib.crc32(b"\2\0\0\0"))


def test_cached_words_have_the_tokenizers_ids():
    """Made-up texts of odd characters: accents alone and composed, separators, contractions, special tokens."""
    tokenizer = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    parts = [chr(code) for code in range(1, 0x180)] + ["'LL", "'s", "\u0301", "\u3000", "\u4e2d", "<|endoftext|>", " ", "it", "RE"] * 9
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert tokenizer.encode(text).tolist() == [*tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, tokens.END_ID]


@pytest.mark.parametrize("n", [0, 1, coder.BLOCK_IDS, 3 * coder.BLOCK_IDS + 5])
def test_coder_round_trip_and_damage(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % coder.IDS
    coded = coder.encode_ids(ids)
    lengths = [min(coder.BLOCK_IDS, n - at) for at in range(0, n, coder.BLOCK_IDS)]
    assert np.array_equal(coder.decode_ids(coded, lengths), ids)
    if n > coder.BLOCK_IDS:
        alone = coder.CodedIds(coded.frequencies, coded.blocks[1:2])
        assert np.array_equal(coder.decode_ids(alone, lengths[1:2]), ids[coder.BLOCK_IDS : 2 * coder.BLOCK_IDS])
        damaged = coder.CodedIds(coded.frequencies, [coded.blocks[0][:-1] + b"?"])
        with pytest.raises(ValueError, match="damaged"):
            coder.decode_ids(damaged, lengths[:1])


def test_benchmark_passages_survive_substitutions(spark):
    item = made_up_words(5, 30)
    changed = item.split()
    changed[7] = changed[18] = "other"
    texts = [made_up_words(6, 50), f"{made_up_words(7, 20)}\n{item}", " ".join(changed).upper(), None, "", item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "short"), (0, item)], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found) == [(1, 0, 20, 30), (2, 0, 0, 28)]
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [0, 3, 4, 5]


def test_short_and_unnamed_benchmark_items_are_found(spark):
    item, other = made_up_words(5, 30), made_up_words(8, 12)
    texts = [f"so Which river is longest? {item}", "which river is longest?", "which river is the longest?", f"x {other}", "", " ", None, "river"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, " Which river is longest?\n"), (None, item), (None, other), (2, ""), (3, " "), (4, None), (5, "is longest?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    expected = {(0, 1, 1, 4), (0, 5, 3, 2), (0, None, 5, 30), (1, 1, 0, 4), (1, 5, 2, 2), (3, None, 1, 12)}
    assert len(found) == len(expected) and {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found} == expected
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [2, 4, 5, 6, 7]


def test_main_text_of_pages(spark):
    menu = "<div>Home</div><div>All news</div>"
    pages = [
        (1, "http://a.org/1", f"<body>{menu}<p>First &amp; <b>only</b>\n text</p></body>"),
        (2, "http://a.org/2", f"<body>{menu}<p>Second text</p></body>"),
        (3, "http://b.org/x", "<nav>Menu</nav><article><h1>Title</h1><p>One<br>two<p>Three<div class='comments'><p>Nice!</div></article><footer>f"),
        (4, None, None),
    ]
    found = webpages.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {1: "First & only text", 2: "Second text", 3: "Title\nOne two\nThree", 4: ""}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='page has-sidebar'><article><p>The whole story</article></div>", "The whole story"),
        ("<div class='page has-sidebar'><p>The whole story</p><div class='sidebar'>Links</div></div>", "The whole story"),
        ("<form id=f><nav>Menu</nav><div><p>The whole story</p><button>Go</button></div></form>", "The whole story"),
        ("<form><nav>Menu</nav><article>The whole story</article><p>Imprint</p></form>", "The whole story"),
        ("<div class='widget'><article>The whole story<aside>Ad</aside></article></div><p>Imprint</p>", "The whole story"),
        ("<article>The whole story<form>Search</form></article><div class='comments'><article>A long reply to it</article></div>", "The whole story"),
        ("<p>The whole story</p><ol class='comment-list'><article>Nice</article></ol><form>Search</form>", "The whole story"),
    ],
)
def test_wrapped_pages_keep_their_text(page, text):
    assert webpages.main_text(webpages.page_lines(f"<body>{page}</body>"), []) == text


def test_mixture_meets_targets(spark):
    rows = [(i, made_up_words(i, 20), "big" if i % 3 else "small") for i in range(600)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(docs).groupBy("source_size").agg({"taken": "sum", "target": "max"}).collect()
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 20 for r in taken)
    assert mixing.mix_sources(docs, shards=5).columns == docs.columns
    assert mixing.targets([10, 100], [1, 1], 165) == [20.0, 145.0]
    quotas = mixing.split_quotas(np.array([7, 30]), 4, 1)
    assert quotas.sum(axis=0).tolist() == [7, 30] and quotas.sum(axis=1).max() - quotas.sum(axis=1).min() <= 1


def test_taken_words_are_those_of_the_mix(spark, monkeypatch):
    """Also with a repeated row and columns named like the plan's."""
    rows = [(i, made_up_words(i, 20) if i % 4 else "", "big" if i % 3 else "small", i, "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string, mix_order long, row string")
    held = dict.fromkeys(range(200), 0)
    for row in mixing.mix_sources(docs).collect():
        assert tuple(row) == rows[row.doc_id]
        held[row.doc_id] += len(row.text.split())
    found = mixing.words_taken(docs).collect()
    assert len(found) == 201 and all(row.taken <= 2 * row.size for row in found)
    taken = dict.fromkeys(range(200), 0)
    for row in found:
        taken[row.doc_id] += row.taken
    assert taken == held and sum(held.values()) > 4000
    mix = mixing.mixed_rows
    monkeypatch.setattr(mixing, "mixed_rows", lambda *args: mix(*args).where("mix_source != '=big'"))
    assert {r.taken > 0 for r in mixing.words_taken(docs).collect() if r.doc_id % 3 and r.doc_id % 4} == {False}


def test_each_shard_is_one_partition_with_its_share(spark):
    rows = [(i, made_up_words(i, 20), "big" if i % 3 else "small") for i in range(3000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=4)
    sizes = [row["count"] for row in mix.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.5 * min(sizes)


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(1)
    texts = [(i, made_up_words(i, 60), draw.random() < 0.2, draw.random() < 0.7) for i in range(1500)]
    rows = [(i, (t + (" nastyword vileword" if bad else "")) if good else " ".join(w + "###" for w in t.split()) + (" nastyword" if bad else "")) for i, t, bad, good in texts]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good), int(bad)) for i, _, bad, good in texts] + [(None, None, None)], "doc_id long, quality int, toxic int")
    for found, truth in ((toxicity.toxicity_of_documents(docs, labels), 2), (quality.quality_of_documents(docs, labels), 3)):
        held = [r for r in found.collect() if r.held_out and r.doc_id is not None]
        assert len(held) > 100 and np.mean([r.predicted == texts[r.doc_id][truth] for r in held]) > 0.95


def test_quality_is_learnt_from_every_labelled_document(spark):
    draw = random.Random(2)
    texts = [" ".join(w + "#" * (draw.random() < i % 7 / 10) for w in made_up_words(i, 40 + i % 61).split()) + "a" * i for i in range(900)]
    marks = [(i, int(draw.random() > i % 7 / 6)) for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    model = quality.train_quality(docs, labels, 40)
    rejected = (model.scores(pa.array(texts)) < quality.THRESHOLD).sum()
    assert rejected == sum(not good for _, good in marks)


def test_rows_are_dealt_whole_into_parts_that_hold_both_labels(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "int(id % 10 = 0) AS label")
    dealt = dealt_parts(rows, {0: 900, 1: 100}, 90).collect()
    assert {row.doc_id for row in dealt} == set(range(1000))
    assert {(row.part, row.label) for row in dealt} == {(part, label) for part in range(10) for label in (0, 1)}
    assert len([row for row in dealt if row.label == 0]) == 900


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        suffixes.string_removals(docs), substrings.window_removals(docs), similarity.similar_documents(docs),
        fingerprints.fingerprint_documents(docs), tokens.encode_documents(docs), mixing.words_taken(docs), mixing.mix_sources(docs),
        decontamination.contaminated_documents(docs, benchmark), toxicity.toxicity_of_documents(docs, labels),
        quality.quality_of_documents(docs, labels), webpages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [result.count() for result in results] == [0] * len(results)
