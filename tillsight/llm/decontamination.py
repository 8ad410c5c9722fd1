"""Finding passages of benchmark questions and answers in documents.

A passage counts when 13 consecutive words of a benchmark item stand in a document, or the whole of
a shorter item. Each such window contains one of the 7-word pieces that an item is cut into, so
an Aho-Corasick automaton over the pieces finds every place to look at in one scan of the text; the
match is then extended word by word. Matches are given as offsets into the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13

# Letters, digits and everything outside ASCII make words; A-Z are lower-cased.
_WORD_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(b if _WORD_BYTES.match(bytes([b])) else 32 for b in range(256)).lower()

# Benchmark text that one automaton holds, and the most that is sent to the executors at all.
AUTOMATON_BYTES = 8_000_000
MAX_BENCHMARK_BYTES = 256_000_000

HITS = ("n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")


def normal_words(text: str | None) -> list[str]:
    """Lower-cased words of a text, one character per UTF-8 byte."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).decode("latin-1").split(" ") if text else []


@dataclass
class Matcher:
    """Automaton over the pieces of some items; each piece knows its items and places in them."""

    items: list[tuple[str, list[str]]]

    def __post_init__(self) -> None:
        step, places = (WINDOW + 1) // 2, {}
        for i, (_, words) in enumerate(self.items):
            size = step if len(words) >= WINDOW else len(words)
            for start in range(0, len(words) - size + 1, size):
                places.setdefault(f" {' '.join(words[start:start + size])} ", []).append((i, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, line: str, words: list[str]) -> Iterator[tuple[str, int, int]]:
        """(item, first word, end word) of each match in ``line``, the words set between spaces."""
        if not len(self.automaton):
            return
        gaps, done = None, {}
        for end, (length, found) in self.automaton.iter(line):
            if gaps is None:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
            at = int(np.searchsorted(gaps, end - length + 1))
            for i, start in found:
                name, item = self.items[i]
                if done.get((i, at - start), 0) > at:  # inside a match already extended along this alignment
                    continue
                low, high = at, at
                while low and low - at + start and words[low - 1] == item[low - 1 - at + start]:
                    low -= 1
                while high < len(words) and high - at + start < len(item) and words[high] == item[high - at + start]:
                    high += 1
                done[i, at - start] = high
                if high - low >= min(WINDOW, len(item)):
                    yield name, low, high


def _original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character offsets in ``text`` of each run of hit words."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD_BYTES.finditer(raw)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    offsets, last, chars = [], 0, 0
    for low, high in zip(edges[::2], edges[1::2]):
        for byte in (places[low][0], places[high - 1][1]):
            chars, last = chars + len(raw[last:byte].decode("utf-8", "surrogatepass")), byte
            offsets.append(chars)
    return [{"start": a, "end": b} for a, b in zip(offsets[::2], offsets[1::2])]


def benchmark_hits(benchmark: DataFrame) -> Callable[[Column], Column]:
    """Column function that finds passages of the benchmark (item_id, text) in a text.

    The benchmark's size is checked before it is sent to the executors. If it needs more than
    one automaton, each is built in turn for every batch, so memory stays bounded.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark of {size} bytes; at most {MAX_BENCHMARK_BYTES} are searched at once")
    items = [(str(r.item_id), words) for r in benchmark.select("item_id", "text").sort("item_id", "text").toLocalIterator()
             if (words := [w for w in normal_words(r.text) if w])]
    parts, room = [[]], AUTOMATON_BYTES
    for name, words in items:
        room -= sum(map(len, words)) + len(words)
        if room < 0:
            parts.append([])
            room = AUTOMATON_BYTES
        parts[-1].append((name, words))
    sent = benchmark.sparkSession.sparkContext.broadcast(parts)

    @F.pandas_udf(HITS)
    def hits(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = lru_cache(maxsize=1)(lambda part: Matcher(sent.value[part]))
        for batch in texts:
            found = [(set(), []) for _ in batch]
            counts = [0] * len(batch)
            for part in range(len(sent.value)):
                for k, text in enumerate(batch):
                    words = [w for w in normal_words(text) if w]
                    counts[k] = len(words)
                    for name, low, high in matcher(part).matches(f" {' '.join(words)} ", words):
                        found[k][0].add(name)
                        found[k][1].append((low, high))
            rows = []
            for text, n, (names, runs) in zip(batch, counts, found):
                hit = np.zeros(n, dtype=np.int8)
                for low, high in runs:
                    hit[low:high] = 1
                rows.append((n, int(hit.sum()), sorted(names), _original_spans(text, hit) if runs else []))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return hits


def contaminated(hits: str = "hits") -> Column:
    """At least a twentieth of the words belong to benchmark passages."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit, items found, spans (character offsets) and contaminated.

    NULL and empty texts have no words and are clean; items without words match nothing. Other
    columns of ``docs`` are ignored.
    """
    found = docs.select("doc_id", benchmark_hits(benchmark)("text").alias("hits"))
    return found.select("doc_id", "hits.*", contaminated().alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, benchmark_hits(benchmark)("text").alias("hits")).where(~contaminated()).select("row.*")


def items_digest(items: Column) -> Column:
    """SHA-256 of the sorted item names, comma-joined."""
    return F.sha2(F.array_join(items, ","), 256)
