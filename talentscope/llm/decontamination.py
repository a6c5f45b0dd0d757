"""Finding benchmark passages in a corpus by spaced-seed hashing.

A mask picks some word positions of a short span and ignores the others, so a passage still
gives the same hash when ignored words were replaced. Hashes of all benchmark and corpus
positions are joined; around each hit the two texts are laid side by side and accepted if a
stretch of the benchmark item has enough equal words. Items shorter than a span are found by
the hash of all their words, so only unchanged. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that each mask compares; the first is 0.
MASKS = ((0, 1, 3, 4, 7, 9), (0, 2, 3, 6, 8, 9), (0, 1, 2, 5, 6, 8))
SPAN = 10
#: A match needs this share of equal words over a stretch of so many (or the whole item, if shorter).
STRETCH_WORDS = 15
EQUAL_SHARE = 0.8
#: A benchmark with more seeds than this is joined by a shuffle.
MAX_BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hash of each word, A-Z in lower case; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(words, lambda word: F.xxhash64(word))


def with_seeds(texts: DataFrame, words: str, place: str, lengths: Sequence[int] = ()) -> DataFrame:
    """One row for each mask and each position where a whole span fits, with columns `place` and seed.

    Each run of as many words as one of `lengths` has a seed too. Positions become rows before
    they are hashed, so that the hashing is compiled code.
    """
    last = F.size(words) - min([SPAN, *lengths])
    places = texts.withColumn(place, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))

    def seed(number: int, picked: Iterable[int], span: int) -> Column:
        hashed = F.xxhash64(F.lit(number), *(F.get(words, F.col(place) + i) for i in picked))
        return F.when(F.col(place) + span <= F.size(words), hashed) if lengths else hashed

    masked = [seed(number, mask, SPAN) for number, mask in enumerate(MASKS)]
    found = places.withColumn("seed", F.explode(F.array(*masked, *(seed(-n, range(n), n) for n in lengths))))
    return found.where("seed is not null") if lengths else found


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_key, item_id and item_words of all items that have words; repeated items count once.

    The key is never null and tells items apart that share an id or have none.
    """
    text = F.btrim("text", F.lit(" \t\n\x0b\f\r"))
    items = benchmark.where(text != "").select("item_id", word_hashes(text).alias("item_words")).distinct()
    return items.select(F.xxhash64("item_id", "item_words").alias("item_key"), "item_id", "item_words")


def benchmark_seeds(items: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """seed, item_key and item_at of all items; those of fewer words than a span, `lengths`, have one seed."""
    columns = ["seed", "item_key", "item_at"]
    seeds = with_seeds(items, "item_words", "item_at").select(columns)
    for n in lengths:
        short = with_seeds(items.where(F.size("item_words") == n), "item_words", "item_at", [n])
        seeds = seeds.unionByName(short.select(columns))
    return seeds


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def equal_words() -> Column:
    """1 or 0 for each item word: whether the document has it at the place that the hit implies."""
    place = F.col("first_word")
    return F.transform(
        F.col("item_words"),
        lambda word, i: F.when((i + place >= 0) & (F.get(F.col("words"), i + place) == word), 1).otherwise(0),
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents that hold a benchmark passage, with the items found.

    Returns `key`, item_id, first_word (where the item begins in the document, negative if
    its beginning is cut off) and equal_words (how many of its words agree), one row for
    each document and item: the best agreement, and the earliest of equal ones. Items without
    an id are told apart by their words.
    """
    items = benchmark_items(benchmark)
    size = F.size("item_words")
    lengths = sorted(row[0] for row in items.where(size < SPAN).select(size).distinct().collect())
    index = benchmark_seeds(items, lengths)
    if index.count() <= MAX_BROADCAST_SEEDS:
        index = F.broadcast(index)
    texts = docs.select(F.col(key), F.xxhash64("doc_id", "text").alias("text_key"), "text")
    places = with_seeds(texts.select("text_key", word_hashes(F.col("text")).alias("words")), "words", "at", lengths)
    hits = places.select("text_key", "at", "seed").join(index, "seed")
    sides = hits.select("text_key", "item_key", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
    matched = (
        sides.join(texts, "text_key")
        .withColumn("words", word_hashes(F.col("text")))
        .join(items, "item_key")
        .withColumn("unnamed", F.when(F.isnull("item_id"), F.col("item_key")))
        .select(key, "item_id", "unnamed", "first_word", equal_words().alias("equal"))
    )
    length = F.least(F.size("equal"), F.lit(STRETCH_WORDS))
    verified = F.exists(
        F.sequence(F.lit(1), F.size("equal") - length + 1),
        lambda start: total(F.slice("equal", start, length)) >= EQUAL_SHARE * length,
    )
    best = F.max(F.struct(total(F.col("equal")).alias("equal_words"), (-F.col("first_word")).alias("before")))
    return (
        matched.where(verified)
        .groupBy(key, "item_id", "unnamed")
        .agg(best.alias("best"))
        .select(key, "item_id", (-F.col("best.before")).alias("first_word"), F.col("best.equal_words").alias("equal_words"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    keyed = docs.withColumn("document_key", F.xxhash64("doc_id", "text"))
    found = contaminated_documents(keyed, benchmark, "document_key").select("document_key").distinct()
    return keyed.join(found, "document_key", "left_anti").drop("document_key")
