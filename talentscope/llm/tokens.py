"""Token-id files: documents in id order, tokenised and stored with a context-mixing range coder.

A file is a Parquet table of segments. A segment holds up to SEGMENT_IDS ids of consecutive
documents: doc_ids and n_tokens say whose they are, frequencies and blocks hold the coded ids.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentscope.llm.coder import BLOCK_IDS, CodedIds, decode_ids, encode_ids
from talentscope.llm.ordering import in_blocks, key_ranges
from talentscope.llm.storage import checkpoint_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
_END = END_ID.to_bytes(2, "little")
SEGMENT_IDS = 4096 * BLOCK_IDS
#: Words that a tokenizer remembers: the first ones it meets, which are the frequent ones.
CACHED_WORDS = 300_000
SEGMENTS = "shard int, segment int, doc_ids array<long>, n_tokens array<int>, frequencies binary, blocks array<binary>"

#: All characters that the tokenizer takes for white space; it never joins what they separate.
_WORD = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
#: str.split takes these for white space too, the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Where the tokenizer cuts a lower-case word of Latin-1 characters: contractions, runs of letters, digits, runs of others.
_LETTERS, _DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+")


class _Pieces(dict):
    """Ids of pieces of words, as bytes of little-endian unsigned 16-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.model = tokenizer.model
        spelling = tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {code: spelling(chr(code))[0][0] for code in range(256) if _WORD.match(chr(code))}

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join([token.id.to_bytes(2, "little") for token in self.model.tokenize(piece.translate(self.letters))])
        if len(self) < CACHED_WORDS:
            self[piece] = ids
        return ids


class WordTokenizer(dict):
    """Encodes texts word by word and remembers the ids of words, as bytes like those of pieces."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = _Pieces(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and max(word) > "\xff" or "<" in word and any(token in word for token in self.special):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u2").tobytes()
        elif (lower := word.lower()).isalpha():
            ids = self.pieces[lower]
        else:
            ids = b"".join(map(self.pieces.__getitem__, _PIECE.findall(lower)))
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text with END_ID after them."""
        words = _WORD.findall(text) if any(map(text.__contains__, _SEPARATORS)) else text.split()
        return np.frombuffer(b"".join([*map(self.__getitem__, words), _END]), "<u2")


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, which share the words it knows."""
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Tokenise every whole text and write the ids in ascending doc_id order.

    Documents without an id come first; rows that repeat an id are kept, in order of their
    texts. A null text is empty: it has only the end id.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = key_ranges(source, "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        shard, number, doc_ids, ids, size = -1, 0, [], [], 0
        for batch in batches:
            blocks = batch.column("block").to_pylist()
            names = batch.column("doc_id").to_pylist()
            for block, name, text in zip(blocks, names, batch.column("text"), strict=True):
                coded = tokenizer.encode(text.as_py())
                if doc_ids and (block != shard or size + len(coded) > SEGMENT_IDS):
                    yield segment(shard, number, doc_ids, ids)
                    number, doc_ids, ids, size = number + 1, [], [], 0
                if block != shard:
                    shard, number = block, 0
                doc_ids.append(name)
                ids.append(coded)
                size += len(coded)
        if doc_ids:
            yield segment(shard, number, doc_ids, ids)

    def segment(shard: int, number: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        coded = encode_ids(np.concatenate(ids))
        row = {
            "shard": shard, "segment": number, "doc_ids": doc_ids, "n_tokens": [len(each) for each in ids],
            "frequencies": coded.frequencies, "blocks": coded.blocks,
        }
        return pa.RecordBatch.from_pylist([row], schema=layout)

    layout = pa.schema(
        [
            ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int32())), ("frequencies", pa.binary()), ("blocks", pa.list_(pa.binary())),
        ]
    )
    (
        in_blocks(source, "doc_id", ranges)
        .repartitionById(max(1, len(ranges)), "block")
        .sortWithinPartitions("block", "block_key", "text")
        .mapInArrow(encode, SEGMENTS)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(SEGMENTS).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    index = table.select("shard", "segment", size.alias("size")).orderBy("shard", "segment").collect()
    starts = accumulate((row["size"] for row in index), initial=0)
    begins = {(row["shard"], row["segment"]): start for row, start in zip(index, starts, strict=False)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                lengths = [BLOCK_IDS] * (len(row["blocks"]) - 1) + [int(ends[-1]) - BLOCK_IDS * (len(row["blocks"]) - 1)]
                ids = decode_ids(CodedIds(row["frequencies"], row["blocks"]), lengths).astype("<u4")
                sums = [zlib.crc32(ids[end - size : end].tobytes()) for end, size in zip(ends, sizes, strict=True)]
                start = begins[row["shard"], row["segment"]] + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return table.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write documents' token files to the shared folder and return what they hold, read back.

    The vocabulary is the path of a tokenizer file that every executor can read; by default
    VOCABULARY in the folder named by TOKENIZER_DIR.
    """
    path = f"{checkpoint_folder(docs)}/tokens-{uuid.uuid4()}"
    write_token_files(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(docs.sparkSession, path)
