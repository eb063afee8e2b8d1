"""Fill-in-the-middle training texts, made from seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of units and code
points before it. To cut a text, only the frames that hold a cut are decompressed; all other
frames go into the rearranged text as they are, because frames one after another are again
a valid compressed text. Digests stream the frames in order.

A unit is a run of letters A-Z or a-z, or any other single code point.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tiffin.llm.words import text_slices

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Percentages of texts that stay plain, and of the others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
_BATCH_BYTES = 1 << 24

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True

STORED = ("doc_id bigint, marked boolean, frames array<binary>, units_before array<bigint>, "
          "chars_before array<bigint>")
REARRANGED = ("doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, frames array<binary>")


def unit_starts(data: bytes) -> np.ndarray:
    """The byte offsets at which the units of UTF-8 text start."""
    held = np.frombuffer(data, np.uint8)
    letter = _LETTER[held]
    start = (held & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def count_chars(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


@dataclass
class Frames:
    """One text in compressed frames, with the units and code points before each and in all."""

    frames: list[bytes]
    units_before: list[int]
    chars_before: list[int]

    def cut(self, units: int, unpack, pack) -> tuple[Frames, list[bytes]]:
        """The text's first ``units`` units, and the frames of the rest."""
        at = bisect_left(self.units_before, units)
        if self.units_before[at] == units:
            return Frames(self.frames[:at], self.units_before[:at + 1], self.chars_before[:at + 1]), self.frames[at:]
        data = unpack(self.frames[at - 1])
        byte = int(unit_starts(data)[units - self.units_before[at - 1]])
        chars = self.chars_before[at - 1] + count_chars(data[:byte])
        first = Frames([*self.frames[:at - 1], pack(data[:byte])], [*self.units_before[:at], units],
                       [*self.chars_before[:at], chars])
        return first, [pack(data[byte:]), *self.frames[at:]]


def store_text(data: bytes, pack, frame_bytes: int = FRAME_BYTES) -> Frames:
    """Compress UTF-8 text in frames of about ``frame_bytes`` that start where a unit starts."""
    starts = unit_starts(data)
    edges, at = [0], 0
    while at + frame_bytes < len(data):
        next_unit = int(np.searchsorted(starts, at + frame_bytes))
        if next_unit == len(starts):
            break
        at = int(starts[next_unit])
        edges.append(at)
    if data:
        edges.append(len(data))
    parts = [data[a:b] for a, b in zip(edges, edges[1:])]
    units = np.searchsorted(starts, edges).tolist()
    chars = np.cumsum([0, *map(count_chars, parts)]).tolist()
    return Frames([pack(part) for part in parts], units, chars)


def rearrange(text: Frames, first: int, second: int, suffix_first: bool, unpack, pack) -> tuple[list[bytes], int, int]:
    """The text's frames with its middle, between two unit counts, at the end; and the code
    points of its prefix and middle."""
    beginning, suffix = text.cut(second, unpack, pack)
    prefix, middle = beginning.cut(first, unpack, pack)
    p, s, m = map(pack, MARKS)
    order = [s, *suffix, p, *prefix.frames] if suffix_first else [p, *prefix.frames, s, *suffix]
    return [*order, m, *middle], prefix.chars_before[-1], beginning.chars_before[-1] - prefix.chars_before[-1]


def restore(text: bytes, form: str) -> bytes:
    """The original of a rearranged text."""
    if form == "plain":
        return text
    rest, middle = text.split(MIDDLE)
    if form == "spm":
        suffix, prefix = rest[len(SUFFIX):].split(PREFIX)
    else:
        prefix, suffix = rest[len(PREFIX):].split(SUFFIX)
    return prefix + middle + suffix


def store_frames(documents: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every text (doc_id, text) as seekable frames; a null or empty text has none.

    ``marked`` tells whether a text holds one of the marks ``<P>``, ``<S>`` and ``<M>``.
    """

    def run(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for whole in batches:
            for batch in text_slices(whole, 1, _BATCH_BYTES):
                texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
                stored = [store_text(t, pack, frame_bytes) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([any(m in t for m in MARKS) for t in texts], pa.bool_()),
                    pa.array([s.frames for s in stored], pa.list_(pa.binary())),
                    pa.array([s.units_before for s in stored], pa.list_(pa.int64())),
                    pa.array([s.chars_before for s in stored], pa.list_(pa.int64()))],
                    names=["doc_id", "marked", "frames", "units_before", "chars_before"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, STORED)


def _drawn(part: int) -> Column:
    """A document's own random number from 0 to 2^32 - 1, fixed by its id."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(stored: DataFrame) -> DataFrame:
    """Rearrange stored texts (see ``store_frames``) so that their middle comes last.

    Form ``psm`` is ``<P>prefix<S>suffix<M>middle``, ``spm`` is ``<S>suffix<P>prefix<M>middle``.
    Two cuts, drawn from the document's id, end the prefix and the middle. A text stays
    ``plain`` if it is empty, holds one of the marks, or is drawn to. Returns doc_id, n
    (units), form, prefix_chars and middle_chars (null if plain) and the result's frames in
    order. Repeated ids draw the same numbers; a null id draws those of an empty one.
    """

    def run(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, marked, frames, units, chars, *drawn in zip(*(c.to_pylist() for c in batch.columns)):
                text = Frames(frames, units, chars)
                if not frames or marked or drawn[2] % 100 >= 100 - PLAIN_PERCENT:
                    rows.append((doc_id, units[-1], "plain", None, None, frames))
                    continue
                first, second = sorted(d % (units[-1] + 1) for d in drawn[:2])
                suffix_first = drawn[3] % 100 < SUFFIX_FIRST_PERCENT
                out, prefix, middle = rearrange(text, first, second, suffix_first, unpack, pack)
                rows.append((doc_id, units[-1], "spm" if suffix_first else "psm", prefix, middle, out))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    drawn = stored.select("doc_id", "marked", "frames", "units_before", "chars_before", *(_drawn(i).alias(f"h{i}") for i in range(4)))
    return drawn.mapInArrow(run, REARRANGED)


def unpack_texts(rearranged: DataFrame) -> DataFrame:
    """Adds the text that the frames hold, and takes the frames away."""

    def run(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            at = batch.schema.get_field_index("frames")
            texts = pa.array([b"".join(map(unpack, frames)).decode() for frames in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, "text", texts)

    return rearranged.mapInArrow(run, REARRANGED.replace("frames array<binary>", "text string"))


def with_digests(rearranged: DataFrame) -> DataFrame:
    """The SHA-256 of every rearranged text, and of the original rebuilt from it and its form.

    The first is taken frame by frame; the second needs the text's sections in another order.
    """

    def run(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            at, outputs, originals = batch.schema.get_field_index("frames"), [], []
            for form, frames in zip(batch.column("form").to_pylist(), batch.column(at).to_pylist()):
                digest, held = hashlib.sha256(), []
                for frame in frames:
                    held.append(unpack(frame))
                    digest.update(held[-1])
                outputs.append(digest.hexdigest())
                originals.append(outputs[-1] if form == "plain" else hashlib.sha256(restore(b"".join(held), form)).hexdigest())
            kept = [batch.column(i) for i in range(at)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(outputs, pa.string()), pa.array(originals, pa.string())],
                                             names=[*batch.schema.names[:at], "output_sha256", "restored_sha256"])

    return rearranged.mapInArrow(
        run, REARRANGED.replace("frames array<binary>", "output_sha256 string, restored_sha256 string"))
