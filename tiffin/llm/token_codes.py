"""Token ids of a corpus in directly addressable codes.

Each id is cut into 8-bit chunks. Level 0 holds every id's lowest chunk, level 1 the next
chunk of the ids that have one, and so on. A bitmap beside each level marks the ids that
continue on the next one, and a rank directory counts its set bits up to every 512th, so
any id is read with one lookup per level and nothing before it is decoded.

A corpus is written as a Parquet table of segments, each one self-contained code with the
documents it holds, in ascending doc_id order.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tiffin.llm.words import span_hashes, text_bytes

END_ID = 1
SEGMENT_TOKENS = 1 << 20
CACHED_WORDS = 200_000
TOGETHER_CHARS = 1 << 22
#: Words whose numbers of ids are remembered; beyond that, only those that have just occurred are.
COUNTED_WORDS = 1 << 21
#: The longest word that is told apart by its hash.
HASHED_BYTES = 1 << 10
_RANK_BITS = 512
_MAGIC = b"DAC1"
#: Where a letter or digit meets a punctuation mark. An apostrophe may belong to the letters after it.
_MARKS = r"[!-&(-/:;=?@\[-`{}~]"
_BORDERS = (f"([A-Za-z0-9])({_MARKS})", f"({_MARKS})([A-Za-z0-9])")

SEGMENTS = ("part int, segment int, first_token bigint, tokens bigint, "
            "doc_ids array<bigint>, lengths array<bigint>, codes binary")


def encode_ids(ids: np.ndarray) -> bytes:
    """The code of an array of unsigned 32-bit ids."""
    ids = np.asarray(ids, np.uint32)
    levels = []
    while True:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.uint64) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint64)
        levels.append(struct.pack("<Q", len(ids)) + (ids & 0xFF).astype(np.uint8).tobytes()
                      + bits.tobytes() + ranks.tobytes())
        if not more.any():
            return _MAGIC + bytes([len(levels)]) + b"".join(levels)
        ids = ids[more] >> 8


class Codes:
    """Read access to one code: single ids by position, or all of them."""

    def __init__(self, data: bytes):
        if data[:4] != _MAGIC:
            raise ValueError("not a token code")
        self.levels, at = [], 5
        for _ in range(data[4]):
            n, at = struct.unpack_from("<Q", data, at)[0], at + 8
            chunks, at = np.frombuffer(data, np.uint8, n, at), at + n
            bits, at = np.frombuffer(data, np.uint8, -(-n // 8), at), at + -(-n // 8)
            count = -(-n // _RANK_BITS) + 1
            ranks, at = np.frombuffer(data, np.uint64, count, at), at + 8 * count
            self.levels.append((chunks, bits, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * level)
            if not bits[position >> 3] >> (position & 7) & 1:
                break
            block = position // _RANK_BITS
            before = np.unpackbits(bits[block * _RANK_BITS // 8:(position >> 3) + 1], bitorder="little")
            position = int(ranks[block]) + int(before[:position - block * _RANK_BITS].sum())
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            higher, ids = ids, chunks.astype(np.uint32)
            ids[more] |= higher << 8
        return ids


class WordTokenizer:
    """Encodes texts word by word with a tokenizer whose pieces span neither white space nor the
    border between a letter or digit and punctuation.

    Words are encoded once and remembered. When ``CACHED_WORDS`` are known, they become the
    older generation; those that still occur move on to the next, the others are forgotten
    with it, so that memory stays bounded and frequent words stay known.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark's tasks keep all cores busy, so threads of the tokenizer's own only cost time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: A control character that stands alone between words and keeps an id of its own.
        self.mark = "\x01"
        (self.mark_id,) = self._ids(self.mark)
        #: Whether letter case makes no difference, so that words can be remembered in lower case.
        self.ignores_case = self._ids("A") == self._ids("a")
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        # A run of a-z is one piece that no normalization changes, so the model alone encodes it.
        rest = []
        for word in words:
            if word.isalpha() and word.islower():
                self.known[word] = array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
            else:
                rest.append(word)
        plain = [w for w in rest if self.mark.encode() not in w]
        groups = [plain[i:i + 50] for i in range(0, len(plain), 50)]
        mark = f" {self.mark} ".encode()
        lines = [mark.join([*group, b""]).decode() for group in groups]
        for group, line in zip(groups, self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(line.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(group, np.flatnonzero(ids == self.mark_id).tolist(), strict=True):
                self.known[word] = data[4 * start:4 * end]
                start = end + 1
        for word in set(rest).difference(plain):
            self.known[word] = np.array(self._ids(word.decode()), "<u4").tobytes()

    def _split(self, texts: list[str | None]) -> pa.ListArray:
        """Each text's words, cut where a letter or digit meets a punctuation mark."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        cut = pc.ascii_lower(texts) if self.ignores_case else texts
        for border in _BORDERS:
            cut = pc.replace_substring_regex(cut, border, r"\1 \2")
        # Special tokens such as <|endoftext|> are known whole and in one case only.
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, cut))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers (null: none).

        About ``TOGETHER_CHARS`` of text are encoded together, each different word once.
        """
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= TOGETHER_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str | None]) -> Iterator[bytes]:
        if len(self.known) >= CACHED_WORDS:
            self.known, self.older = {}, self.known
        words = self._split(texts)
        coded = words.flatten().cast(pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.known]
        self.known.update([(word, self.older[word]) for word in new if word in self.older])
        self._learn([word for word in new if word not in self.known])
        ids = [self.known[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins, at = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        counts = sizes[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(begins[at] - ends[:-1], counts) + np.arange(ends[-1])
        data = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = (4 * ends[words.offsets.to_numpy()]).tolist()
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield data[start:end]

    def split(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all words that can be encoded on their own, and each word's bounds among them."""
        pieces = self._split(words)
        return pieces.flatten(), pieces.offsets.to_numpy()

    def count(self, pieces: list[bytes]) -> list[int]:
        """The number of ids of each piece; nothing is remembered."""
        tokenize = self.model.tokenize
        sizes = {p: len(tokenize(p.decode())) for p in pieces if p.isalpha() and p.islower()}
        rest, held = [p for p in pieces if p not in sizes], self.known
        self.known = {}
        self._learn(rest)
        sizes.update((p, len(ids) // 4) for p, ids in self.known.items())
        self.known = held
        return [sizes[p] for p in pieces]


class TokenCounts:
    """How many ids a tokenizer gives to words, remembered by the words' hashes.

    A new word is cut into pieces that are encoded on their own; these are looked up, too.
    """

    def __init__(self, path: str):
        self.tokenizer = WordTokenizer(path)
        self.hashes, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _own(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a word has to be encoded itself: hashes ignore letter case, and are weak for very long words."""
        own = ends - starts > HASHED_BYTES
        marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        if not self.tokenizer.ignores_case:
            marks = np.concatenate([marks, np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))])
        own[np.searchsorted(starts, marks, "right") - 1] = True
        return own

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of ids of every word that lies at the given spans of the texts' bytes."""
        own = self._own(data, starts, ends)
        if not own.any():
            return self._remembered(hashes, lambda new: self._of_new(data, starts[new], ends[new]))
        counts, hashed = np.zeros(len(starts), np.int64), np.flatnonzero(~own)
        words = (data[start:end].tobytes().decode() for start, end in zip(starts[own].tolist(), ends[own].tolist()))
        counts[own] = [len(ids) // 4 for ids in self.tokenizer.encode(words)]
        counts[hashed] = self._remembered(
            hashes[hashed], lambda new: self._of_new(data, starts[hashed[new]], ends[hashed[new]]))
        return counts

    def _of_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        data = data.tobytes()
        pieces, bounds = self.tokenizer.split([data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        letters, at = text_bytes(pieces)
        counts = self._remembered(span_hashes(letters, at[:-1], at[1:]), lambda new: self.tokenizer.count(
            pieces.take(pa.array(new)).cast(pa.binary()).to_pylist()))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds])

    def _remembered(self, hashes: np.ndarray, count: Callable[[np.ndarray], Sequence[int]]) -> np.ndarray:
        """The number for each hash; ``count`` gives those of new ones, by places where they occur."""
        coded = pa.array(hashes.view(np.int64)).dictionary_encode()
        distinct, at = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        place = np.searchsorted(self.hashes, distinct)
        known = (np.append(self.hashes, 0)[place] == distinct) & (place < len(self.hashes))
        counts = np.append(self.counts, 0)[place]
        if not known.all():
            example = np.zeros(len(distinct), np.int64)
            example[at] = np.arange(len(at))
            counts[~known] = count(example[~known])
            self._remember(distinct, counts)
        return counts[at]

    def _remember(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        if len(self.hashes) >= COUNTED_WORDS:
            self.hashes, self.counts = hashes, counts
            return
        place = np.searchsorted(self.hashes, hashes)
        new = (np.append(self.hashes, 0)[place] != hashes) | (place == len(self.hashes))
        self.hashes = np.insert(self.hashes, place[new], hashes[new])
        self.counts = np.insert(self.counts, place[new], counts[new])


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs, so that they share the words it knows."""
    return WordTokenizer(path)


@functools.cache
def token_counts(path: str) -> TokenCounts:
    """One memory of token counts for all tasks that a worker process runs."""
    return TokenCounts(path)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode every document (doc_id, text) and write the segments to a new folder.

    Each document's ids end with ``end_id``; a null or empty text has only that one.
    Documents are ordered by doc_id, null ids first; an empty table gives a store
    without segments. ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        from pyspark import TaskContext

        tokenizer = word_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        part, segment, first, held, docs = TaskContext.get().partitionId(), 0, 0, [], []

        def packed():
            ids = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame([{"part": part, "segment": segment, "first_token": first, "tokens": len(ids),
                                  "doc_ids": docs, "lengths": [len(h) // 4 for h in held], "codes": encode_ids(ids)}])

        size = 0
        for batch in batches:
            doc_ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, ids in zip(doc_ids, tokenizer.encode(batch["text"]), strict=True):
                held.append(ids + end)
                docs.append(None if doc_id is None else int(doc_id))
                size += len(held[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield packed()
                    segment, first, size, held, docs = segment + 1, first + size, 0, [], []
        if docs:
            yield packed()

    spark = documents.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(parts, "doc_id")
    (ordered.sortWithinPartitions("doc_id").mapInPandas(encode, SEGMENTS)
     .write.mode("errorifexists").option("compression", "uncompressed").parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments with ``first_token`` counted over the whole store.

    Only one total per written partition is added up in a single task.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("total"))
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return segments.join(F.broadcast(starts), "part").withColumn(
        "first_token", F.col("first_token") + F.col("before")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens and
    the CRC-32 of its ids, all taken from the decoded segments."""

    def decode(batches):
        for batch in batches:
            for row in batch.itertuples():
                ids = memoryview(Codes(row.codes).all().astype("<u4").tobytes())
                ends = np.cumsum(row.lengths).astype(np.int64)
                starts = ends - np.asarray(row.lengths, np.int64)
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), "Int64"), "start": row.first_token + starts,
                    "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]})

    return read_segments(spark, path).select("first_token", "doc_ids", "lengths", "codes").mapInPandas(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
