"""Aligning the tokens that two tokenizers cut the same text into.

Both token sequences are reduced to the byte offsets where their tokens end. Where one sequence runs
along the other token by token, their end arrays are equal but for a shift of the index; exponential
probing compares ever longer stretches at the current shift and jumps over them. Where they differ,
the smaller end is advanced until both meet again, which closes an irregular group and gives the next
shift.

Neither tokenizer joins a word to the space after it, so texts are encoded word by word, and a word
that was seen before is looked up. Long texts are aligned in parts that end with a word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import join_lookup, stored

# Words aligned at once, words remembered by a task, and the longest word worth remembering.
PART_WORDS, KNOWN_WORDS, LONG_WORD = 100_000, 500_000, 100

# New words encoded in one go.
TOGETHER = 1000

# Tokens compared at first where both sequences end together; the number doubles from then on.
PROBE = 16

# Id pairs up to which their counts may be broadcast, about 50 bytes each.
BROADCAST_PAIRS = 1_000_000

# A word begins at a space that follows anything but white space and does not end the text.
WORD_START = re.compile(r"(?s)(?<=\S)(?= .)")

RESULT = ("n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def _byte_level_alphabet() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(0x100 + i): b for i, b in enumerate(others)}}


def _piece_bytes(piece: str) -> bytes:
    """Bytes of a sentence piece: ``<0xHH>`` is one byte, U+2581 a space."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode("utf-8")


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece model (B), with the tokens of the words they have read."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_level_alphabet()
        vocabulary = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_a = [bytes(alphabet[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [_piece_bytes(name) for name in names]
        self.lengths = [np.array([len(t) for t in table], dtype=np.int64) for table in (self.bytes_a, self.bytes_b)]
        self.by_word = not any(re.search("[^▁]▁", name) for name in names)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def words(self, text: str) -> list[str]:
        """Parts of a text, each with the space before it, that both tokenizers treat on their own."""
        return WORD_START.split(f" {text}") if self.by_word else [f" {text}"]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of A and B for words in a row, or None if either loses some of their bytes."""
        text = "".join(words)
        ids = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:])
        raw = text.encode("utf-8")
        if all(b"".join(map(table.__getitem__, x)) == raw for table, x in zip((self.bytes_a, self.bytes_b), ids)):
            return tuple(np.array(x, dtype=np.int32) for x in ids)
        return None

    def learn(self, words: set[str]) -> None:
        """Remember the tokens of new words, encoded together; a word that loses some of its bytes has None."""
        new = [word for word in words if word not in self.known]
        joined = [word for word in new if not word[-1].isspace()]
        for i in range(0, len(joined), TOGETHER):
            part = joined[i:i + TOGETHER]
            found = self.encode(part)
            if found is None:
                continue
            ends = np.cumsum([len(word.encode("utf-8")) for word in part])
            cut = []
            for ids, lengths in zip(found, self.lengths):
                places = (4 * np.searchsorted(np.cumsum(lengths[ids]), ends, side="right")).tolist()
                raw = ids.tobytes()
                cut.append([raw[a:b] for a, b in zip([0, *places], places)])
            self.known.update(zip(part, zip(*cut)))
        for word in new:
            if word not in self.known:
                found = self.encode([word])
                self.known[word] = found and tuple(ids.tobytes() for ids in found)

    def tokens(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]] | None:
        """Ids of A and B for each part of a text, or None if either loses some of its bytes."""
        words = self.words(text)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(set(words))
        found = list(map(self.known.__getitem__, words))
        for word in words:
            if len(word) > LONG_WORD:
                self.known.pop(word, None)
        if None in found:
            return None
        parts = (found[i:i + PART_WORDS] for i in range(0, len(found), PART_WORDS))
        return (tuple(np.frombuffer(b"".join(side), dtype=np.int32).astype(np.int64) for side in zip(*part)) for part in parts)


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Index pairs (i, j) with a[i] == b[j], for two ascending arrays with the same last value.

    The first difference inside a compared stretch is the lowest bit in which the two differ.
    """
    raw_a, raw_b, list_a, list_b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    i = j = 0
    runs = []
    while i < len(list_a):
        here, there = list_a[i], list_b[j]
        if here < there:
            i += 1
        elif here > there:
            j += 1
        else:
            start, step, differ = i, PROBE, 0
            while not differ and i < len(list_a):
                x = int.from_bytes(raw_a[8 * i:8 * (i + step)], "little")
                differ = x ^ int.from_bytes(raw_b[8 * j:8 * (j + step)], "little")
                same = ((differ & -differ).bit_length() - 1) // 64 if differ else min(step, len(list_a) - i)
                i, j, step = i + same, j + same, 2 * step
            runs.append((start, j - i, i - start))
    start, shift, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    first = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    return np.stack([first, first + np.repeat(shift, length)])


@lru_cache(maxsize=32)
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to size - 1 as rows of bytes with room for a separator, and their lengths."""
    names = np.char.encode(np.arange(size).astype(str))
    rows = np.frombuffer(names.astype(f"S{names.dtype.itemsize + 1}").tobytes(), dtype=np.uint8)
    return rows.reshape(size, -1), np.char.str_len(names)


def write_groups(a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> bytes:
    """Groups as text: ``a1,a2|b1;a3|b2,b3;``, given the last token of each group in A and B."""
    rows, lengths = _decimals(1 << int(max(a.max(), b.max())).bit_length())
    last_a, last_b = ends
    group_a = np.repeat(np.arange(len(last_a)), np.diff(last_a, prepend=-1))
    group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
    place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(b)) + last_a[group_b] + 1
    ids = np.empty(len(a) + len(b), dtype=np.int64)
    ids[place_a], ids[place_b] = a, b
    marks = np.full(len(ids), ord(","), dtype=np.uint8)
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
    text, length = rows[ids], lengths[ids]
    text[np.arange(len(ids)), length] = marks
    return text[np.arange(text.shape[1]) <= length[:, None]].tobytes()


def align(pair: TokenizerPair, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
    """Token counts, groups, their digest, and how often each id pair (A's in the high half) is linked."""
    parts = pair.tokens(text) if text else None
    if parts is None:
        return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)
    digest, sizes, linked, before = hashlib.sha256(), np.zeros(3, dtype=np.int64), [], b""
    for a, b in parts:
        ends = common_ends(np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b]))
        written = write_groups(a, b, ends)
        digest.update(before + written[:-1])
        before = b";"
        sizes += len(a), len(b), ends.shape[1]
        linked.append(np.unique((a[ends[0]] << 32) | b[ends[1]], return_counts=True))
    keys, counts = (np.concatenate(x) for x in zip(*linked))
    if len(linked) > 1:
        keys, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, weights=counts)
    return *sizes.tolist(), digest.hexdigest(), keys, counts.astype(np.int32)


@lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def aligned(byte_level: str, pieces: bytes) -> Callable[[Column], Column]:
    """Column function that aligns the tokens of a text."""
    @F.pandas_udf(RESULT)
    def alignments(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = _pair(byte_level, pieces)
        names = [field.split()[0] for field in RESULT.split(", ")]
        for batch in texts:
            yield pd.DataFrame([align(pair, text) for text in batch], columns=names)
    return alignments


def pair_counts(found: DataFrame) -> DataFrame:
    """Links of each id pair in the whole corpus, and whether no pair with the same B id has more."""
    linked = found.select(F.inline(F.arrays_zip("pairs", "times")).alias("linked", "times"))
    counts = stored(linked.groupBy("linked").agg(F.sum("times").alias("count")))
    b_id = F.col("linked").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("most"))
    return stored(counts.join(most, b_id == F.col("b")).select("linked", "count", (F.col("count") == F.col("most")).alias("best")))


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Alignment of every document's tokens under two tokenizers; one row per row.

    A is a byte-level BPE file of ``tokenizers``, B a ``sentencepiece`` model; both read a space before
    the text. Groups end where a token of A and one of B end at the same byte; these two are linked.
    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose id pair is the most
    frequent one of its B id in the corpus), count_sum (corpus-wide links of each link's pair, added up)
    and groups_sha256. NULL and empty texts, and texts that either tokenizer does not give back
    byte by byte, have zeros and an empty digest. Other columns are ignored.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        files = a.read(), b.read()
    found = stored(docs.select("doc_id", aligned(*files)("text").alias("found")).select("doc_id", "found.*")
                   .withColumn("row", F.monotonically_increasing_id()))
    links = found.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    scored = join_lookup(links, pair_counts(found), F.col("pair") == F.col("linked"), rows_bound=BROADCAST_PAIRS)
    sums = scored.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    total = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.join(sums, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), total("n_best"), total("count_sum"), "groups_sha256")


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
