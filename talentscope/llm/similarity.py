"""Exact similarity join of documents on word shingles, by token-combination prefixes.

Two sets with a Jaccard similarity of 3/4 or more share a token within short prefixes of
both, in any common order of tokens. Here rare tokens come first. A prefix of rare tokens is
indexed token by token. Where it reaches frequent tokens it is extended, so that similar
sets must share several of them; these fall into classes, and only pairs of tokens of one
class are indexed. Sets that meet in the index are then verified:

1. equal sets count as one from the start;
2. the sets under an index entry are compared by parity bitmaps, which never reject a
   similar pair, and the survivors form clusters;
3. inside a cluster the whole sets are compared exactly.

A comparison walks from set to set: one that is linked already is not compared again, so a
dense group of near copies costs few comparisons. Groups above BLOCK sets are dealt to
several tasks, two blocks to each, and no pair is written that is not needed to connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.components import connected_components
from talentscope.llm.hashing import TextSlice, mixed, shingle_hashes, text_slices, words_of
from talentscope.llm.ordering import whole_groups
from talentscope.llm.repeats import NO_ID, keyed
from talentscope.llm.storage import stored

SHINGLE_WORDS = 5
#: Cells of the table that estimates how many documents hold a token; its size is fixed.
CELLS = 1 << 22
CHUNK = 1 << 14
#: Below the first size, single tokens are indexed even if frequent; from the second on, combinations.
SMALL, COMBINED = 22, 12
BLOCK = 2000

#: Two similar sets lie on the same or on neighbouring levels.
_LEVELS = np.unique(np.ceil((4 / 3) ** np.arange(120)).clip(max=2**62).astype(np.int64))


def token_sets(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each text's distinct shingles, in order of text and hash."""
    text, token = shingle_hashes(words_of(part, lower=True), SHINGLE_WORDS)
    order = np.lexsort((token, text))
    text, token = text[order], token[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (token[1:] != token[:-1])
    return text[new], token[new]


def set_ids(text: np.ndarray, token: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each set begins, its size, and a hash that equal sets share."""
    bounds = np.searchsorted(text, np.arange(n_texts + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(token ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
    size = np.diff(bounds)
    return bounds, size, mixed(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64)).view(np.int64)


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Which of at least len(tokens) bins, a power of two, hold an odd number of tokens."""
    bits = max(64, 1 << int(len(tokens) - 1).bit_length())
    odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def described_sets(docs: DataFrame) -> DataFrame:
    """doc_id, doc_key, set_id, size and bitmap of every keyed document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                text, token = token_sets(part)
                bounds, size, set_id = set_ids(text, token, len(part))
                bitmaps = [parity_bitmap(token[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                rows = batch.slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("doc_key"), pa.array(set_id), pa.array(size), pa.array(bitmaps)],
                    names=["doc_id", "doc_key", "set_id", "size", "bitmap"],
                )

    return docs.mapInArrow(describe, "doc_id long, doc_key long, set_id long, size long, bitmap binary")


def frequent_cells(docs: DataFrame) -> np.ndarray:
    """Which of CELLS groups of tokens hold at least one token that many documents share.

    These are the groups that occur far more often than the mean one. Each task counts in one table
    of fixed size and sends its filled chunks in as few bytes a cell as they need.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                token = shingle_hashes(words_of(part, lower=True), SHINGLE_WORDS)[1]
                np.add.at(total, (token % np.uint64(CELLS)).astype(np.int64), np.uint32(1))
        for number, counts in enumerate(total.reshape(-1, CHUNK)):
            if counts.any():
                yield chunk(number, counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[number] = total.get(number, 0) + unpacked(counts)
        for number, counts in total.items():
            yield chunk(number, counts)

    def chunk(number: int, counts: np.ndarray) -> pa.RecordBatch:
        data = counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([data], pa.binary())], names=["chunk", "counts"])

    def unpacked(data: bytes) -> np.ndarray:
        return np.frombuffer(data, f"<u{len(data) // CHUNK}").astype(np.int64)

    schema = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).toArrow()
    chunks = dict(zip(rows.column("chunk").to_pylist(), rows.column("counts").to_pylist(), strict=True))
    mean = sum(int(unpacked(data).sum()) for data in chunks.values()) / CELLS
    frequent = np.zeros((CELLS // CHUNK, CHUNK), bool)
    for number, data in chunks.items():
        frequent[number] = unpacked(data) > 64 + 3 * mean
    return frequent.ravel()


def token_pairs(tokens: np.ndarray, level: int, classes: int) -> np.ndarray:
    """A hash of each pair of tokens that fall into one class."""
    kind = mixed(tokens) % np.uint64(classes)
    order = np.lexsort((tokens, kind))
    tokens, kind = tokens[order], kind[order]
    found, apart = [], 1
    while apart < len(tokens):
        same = kind[apart:] == kind[:-apart]
        if not same.any():
            break
        found.append(mixed(mixed(tokens[:-apart][same] + np.uint64(level)) + tokens[apart:][same]))
        apart += 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def prefix_entries(part: TextSlice, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries and set ids of a slice's distinct sets."""
    text, token = token_sets(part)
    bounds, size, set_id = set_ids(text, token, len(part))
    common = frequent[(token % np.uint64(CELLS)).astype(np.int64)]
    order = np.lexsort((token, common, text))
    token, common = token[order], common[order]
    first = np.zeros(len(part), bool)
    first[np.unique(set_id, return_index=True)[1]] = True
    prefix = size - -(-3 * size // 4) + 1
    rank = np.arange(len(token)) - bounds[text]
    single = first[text] & (rank < prefix[text]) & (~common | (size[text] < SMALL))
    entries, owners = [token[single]], [set_id[text[single]]]
    rare = np.bincount(text[~common], minlength=len(part))
    for i in np.flatnonzero(first & (rare < prefix) & (size >= COMBINED)):
        at = int(np.searchsorted(_LEVELS, size[i], side="right"))
        for level in (at, at + 1):
            classes = max(1, int(_LEVELS[level - 1]) // 8)
            reach = min(bounds[i] + prefix[i] + classes, bounds[i + 1])
            pairs = token_pairs(token[bounds[i] + rare[i] : reach], level, classes)
            entries.append(pairs)
            owners.append(np.full(len(pairs), set_id[i]))
    return np.concatenate(entries), np.concatenate(owners)


def sharing_lists(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The distinct lists of sets that share an index entry: list_id and members."""
    spread = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                entry, set_id = prefix_entries(part, spread.value)
                yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(set_id)], names=["entry", "set_id"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows in whole_groups(batches, ["entry"]):
            entry, set_id = (rows.column(name).to_numpy() for name in ("entry", "set_id"))
            new = np.ones(len(entry), bool)
            new[1:] = (entry[1:] != entry[:-1]) | (set_id[1:] != set_id[:-1])
            entry, set_id = entry[new], set_id[new]
            heads = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
            sizes = np.diff(np.append(heads, len(entry)))
            sums = np.add.reduceat(mixed(set_id.view(np.uint64)), heads).view(np.int64)
            _, kept = np.unique(sums, return_index=True)
            kept = [i for i in kept if sizes[i] > 1 and int(sums[i]) not in seen]
            if len(seen) > 1_000_000:
                seen.clear()  # it only saves sending a list again
            seen.update(int(sums[i]) for i in kept)
            members = [set_id[heads[i] : heads[i] + sizes[i]] for i in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums[kept] if kept else [], pa.int64()), pa.array(members, pa.list_(pa.int64()))],
                names=["list_id", "members"],
            )

    entries = docs.select("text").mapInArrow(index, "entry long, set_id long")
    lists = entries.repartition("entry").sortWithinPartitions("entry", "set_id")
    return lists.mapInArrow(gather, "list_id long, members array<long>").dropDuplicates(["list_id"])


def may_match(sizes: np.ndarray, bitmaps: list[np.ndarray], one: int, others: np.ndarray) -> np.ndarray:
    """Which others could be similar to one: the sets differ at least where their bitmaps do."""
    total = sizes[one] + sizes[others]
    near = 4 * np.minimum(sizes[one], sizes[others]) >= 3 * np.maximum(sizes[one], sizes[others])
    for i in np.flatnonzero(near):
        a, b = sorted((bitmaps[one], bitmaps[others[i]]), key=len)
        b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
        near[i] = 7 * int(np.bitwise_count(a ^ b).sum()) <= total[i]
    return near


def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have 100 * intersection >= 75 * union."""
    place = np.searchsorted(a, b)
    shared = int((a[np.minimum(place, len(a) - 1)] == b).sum())
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def connecting_links(n: int, test: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what passing pairs of 0..n-1 connect; linked items are not tested again."""
    links, left = [], np.arange(n)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            passed = test(one, left)
            links += [(one, int(other)) for other in left[passed]]
            reached += left[passed].tolist()
            left = left[~passed]
    return links


def links_within(groups: DataFrame, exact: bool) -> DataFrame:
    """Links (a, b) between the sets of each group: columns group_id, group_size, set_id, size, bitmap and, if exact, tokens."""
    blocks = F.ceil(F.col("group_size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (
        groups.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or own <> other")
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "own", "other", "group_size")
    )
    keys = ["group_id", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, keys):
            key = np.column_stack([rows.column(name).to_numpy() for name in keys])
            heads = np.flatnonzero(np.concatenate([[True], np.any(key[1:] != key[:-1], axis=1)]))
            set_id, sizes = rows.column("set_id").to_numpy(), rows.column("size").to_numpy()
            bitmaps = [np.frombuffer(each, np.uint64) for each in rows.column("bitmap").to_pylist()]
            tokens = [np.frombuffer(each, np.uint64) for each in rows.column("tokens").to_pylist()] if exact else []
            found: list[tuple[int, int]] = []
            for start, end in zip(heads, np.append(heads[1:], len(key)), strict=True):

                def test(one: int, others: np.ndarray, start: int = start) -> np.ndarray:
                    passed = may_match(sizes, bitmaps, start + one, start + others)
                    for i in np.flatnonzero(passed) if exact else ():
                        passed[i] = is_similar(tokens[start + one], tokens[start + others[i]])
                    return passed

                found += [(start + a, start + b) for a, b in connecting_links(end - start, test)]
            ends = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(set_id[ends[:, 0]]), pa.array(set_id[ends[:, 1]])], names=["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def with_tokens(docs: DataFrame) -> DataFrame:
    """Replace a document's text by its sorted shingle hashes."""
    schema = docs.drop("text").withColumn("tokens", F.lit(b"")).schema

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                text, token = token_sets(part)
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                tokens = [token[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                rows = batch.slice(part.first_row, len(part)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(tokens, pa.binary())], names=[*rows.schema.names, "tokens"])

    return docs.mapInArrow(hash_texts, schema)


def grouped_sets(source: DataFrame) -> DataFrame:
    """doc_id, doc_key, size and component, a label that linked sets share, of every keyed document."""
    sets = stored(described_sets(source)).rows
    lists = stored(sharing_lists(source, frequent_cells(source))).rows
    shapes = sets.where("size > 0").groupBy("set_id").agg(
        F.first("size").alias("size"), F.first("bitmap").alias("bitmap"), F.min("doc_key").alias("doc_key")
    )
    entries = lists.select(
        F.col("list_id").alias("group_id"), F.size("members").alias("group_size"), F.explode("members").alias("set_id")
    )
    clusters = connected_components(links_within(entries.join(shapes.drop("doc_key"), "set_id"), exact=False))
    clusters = clusters.select(F.col("node").alias("set_id"), F.col("component").alias("group_id"))
    sized = clusters.join(clusters.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id")
    texts = source.select("doc_key", "text").join(sized.join(shapes, "set_id"), "doc_key")
    whole = with_tokens(texts).dropDuplicates(["set_id"])
    groups = connected_components(links_within(whole.drop("doc_key"), exact=True))
    return (
        sets.drop("bitmap")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Words are split at space and the control characters from tab to carriage return, with
    A-Z in lower case. A document's set holds its distinct runs of five words, or its whole
    word sequence if that is shorter. Two documents link when the intersection is at least
    3/4 of the union. Documents without words link with nothing.

    Returns doc_id, n_shingles and component_id, the least doc_id of the group. Rows that
    repeat an id are separate documents; those without an id come last in their group.
    """
    grouped = grouped_sets(keyed(docs))
    least = grouped.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")), F.lit(NO_ID)).alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with only the first, by id, of each group that similar_documents finds.

    Documents without words stay, but repeated rows go.
    """
    grouped = grouped_sets(keyed(docs))
    first = grouped.where("size > 0").groupBy("component").agg(F.min_by("doc_key", F.struct("doc_id", "doc_key")).alias("row_key"))
    kept = first.select("row_key").unionByName(grouped.where("size = 0").select(F.col("doc_key").alias("row_key"))).distinct()
    keys = docs.withColumn("row_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    return keys.join(kept, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)
