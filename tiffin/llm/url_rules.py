"""URL rules matched by a bit-parallel wildcard automaton.

All rules are laid side by side in the bits of a few 64-bit words, one bit for each
pattern position. Reading one byte shifts every pattern's states at once (Shift-And); a
bit that stands before a ``*`` also keeps its place. The URLs of a batch are read
together, byte by byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tiffin.llm.words import text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """Matches canonical URLs: a dot, the host, ``#`` and the path.

        Neither host nor path can hold a ``#``, so the rule's host only fits the end of the URL's.
        """
        return f"*.{self.host}#{self.path}*"


class WildcardAutomaton:
    """Matches byte strings against many patterns at once.

    In a pattern ``*`` stands for any bytes and ``?`` for one character (UTF-8).
    """

    def __init__(self, patterns: list[str]):
        starts, finals, bit = [], [], 0
        steps: list[tuple[int, int | None]] = []
        stay = []
        for pattern in patterns:
            starts.append(bit)
            for byte in pattern.encode():
                if byte == ord("*"):
                    stay.append(bit)
                else:
                    bit += 1
                    steps.append((bit, None if byte == ord("?") else byte))
            finals.append(bit)
            bit += 1
        self.words = -(-max(bit, 1) // 64)
        self.start, self.stay = self._bits(starts), self._bits(stay)
        self.finals = np.array(finals, np.int64)
        self.enter = np.zeros((256, self.words), np.uint64)
        for byte in range(256):
            one_character = byte & 0xC0 != 0x80
            self.enter[byte] = self._bits([b for b, want in steps if want == byte or want is None and one_character])
        self.characters = self._bits([b for b, want in steps if want is None])

    def _bits(self, positions: list[int]) -> np.ndarray:
        words = np.zeros(self.words, np.uint64)
        for position in positions:
            words[position >> 6] |= np.uint64(1 << (position & 63))
        return words

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For every string in ``data`` and every pattern, whether the whole string matches."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.start, (len(lengths), 1))
        first, lengths = bounds[:-1][order], lengths[order]
        for place in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -place, "left"))
            now, byte = state[:active], data[first[:active] + place]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved &= self.enter[byte]
            inside = ((byte & 0xC0) == 0x80)[:, None]
            state[:active] = moved | now & (self.stay | np.where(inside, self.characters, np.uint64(0)))
        found = np.empty((len(lengths), len(self.finals)), bool)
        found[order] = state[:, self.finals >> 6] >> (self.finals & 63).astype(np.uint64) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Judge the url of every page by the longest rule that fits it.

    Returns page_id, host, path, rule (its host and path, null if none fits) and verdict
    (``otherwise`` if none fits). A null url, or one without ``://``, has an empty host and
    path and fits no rule. Of equally long rules, the first one listed decides.
    """
    by_length = sorted(rules, key=lambda rule: -len(rule.name))

    def judge(batches):
        automaton = WildcardAutomaton([rule.pattern for rule in by_length])
        names = pa.array([rule.name for rule in by_length] + [None], pa.string())
        verdicts = pa.array([rule.verdict for rule in by_length] + [otherwise], pa.string())
        for batch in batches:
            found = automaton.matches(*text_bytes(batch.column(3)))
            best = pa.array(np.where(found.any(axis=1), found.argmax(axis=1) if rules else 0, len(rules)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], names.take(best), verdicts.take(best)],
                names=["page_id", "host", "path", "rule", "verdict"])

    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    canonical = parts.withColumn("canonical", F.concat(F.lit("."), "host", F.lit("#"), "path"))
    kind = dict(pages.dtypes)["page_id"]
    return canonical.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
