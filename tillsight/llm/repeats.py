"""Removing long byte strings that occur more than once in a corpus.

A suffix sort by bucket-pointer refinement: suffixes begin in buckets of equal first bytes, and a
bucket is refined by the bucket numbers of the suffixes a little further on, which doubles the length
it stands for; the refined numbers serve the next round. Bucket numbers are hashes of the content,
so they mean the same in every document.

Comparing every suffix of a corpus would shuffle many times its size. Each string of LENGTH bytes
therefore belongs to an anchor, the start inside it with the smallest bucket number at GRAM bytes;
equal strings have equal anchors. Anchors with the same number meet, and:
- if everything around two anchors that their strings can reach is equal, so are all their strings;
- otherwise one anchor of each kind sends its surroundings, whose strings are then compared one by one.

Long texts are read in pieces that overlap by as much as an anchor can see, so a task's memory does not
grow with the longest text. The starts of repeated strings are kept as ranges and cut out by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.common import stored

LENGTH, GRAM = 400, 100

# Bytes worked on at once: several short texts, or a piece of a long one.
BLOCK = 1 << 19
POSITION_BITS = 32

# Kinds of surroundings of one anchor that a task compares alone; the strings of more are dealt out.
CROWD = 500

INTS, LONGS = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
ANCHORS = (T.StructType().add("places", INTS).add("lows", INTS).add("highs", INTS)
           .add("grams", LONGS).add("surroundings", LONGS))


def _refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket numbers of suffixes, refined by those of later suffixes."""
    mixed = bucket * np.uint64(0x9E3779B97F4A7C15) + later
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def buckets(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Bucket number of every suffix by its first n bytes, for each of the ascending ``lengths``."""
    numbers, known, found = data.astype(np.uint64) + np.uint64(1), 1, []
    for length in lengths:
        while known < length:
            step = min(known, length - known)
            numbers = _refine(numbers[:-step], numbers[step:])
            known += step
        found.append(numbers)
    return found


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def find_anchors(texts: list[bytes]) -> list[tuple[np.ndarray, ...]]:
    """Anchors of each text: place, first and last start of its strings, its bucket, its surroundings."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    none = tuple(np.zeros(0, dtype=t) for t in (np.int32, np.int32, np.int32, np.int64, np.int64))
    if sizes.max(initial=0) < LENGTH:
        return [none] * len(texts)
    grams, full = buckets(data, GRAM, LENGTH)
    smallest = (grams >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(grams), dtype=np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while width < window:
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    starts = np.repeat(ends - sizes, sizes)
    valid = np.flatnonzero(np.arange(len(full)) + LENGTH <= np.repeat(ends, sizes)[:len(full)])
    chosen = (smallest[valid] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    at, low, high = chosen[first], valid[first], valid[np.append(first[1:], len(valid)) - 1]
    begin, end = starts[at], np.repeat(ends, sizes)[at]
    reach = LENGTH - GRAM
    left, right = np.maximum(at - reach, begin), np.minimum(at, end - LENGTH)
    cut = (np.minimum(at - begin, reach) * 1000 + np.minimum(end - at, LENGTH)).astype(np.uint64)
    around = _refine(_refine(full[left], full[right]), cut)
    parts = [(at - begin).astype(np.int32), (low - begin).astype(np.int32), (high - begin).astype(np.int32),
             grams[at].view(np.int64), around.view(np.int64)]
    cuts = np.searchsorted(at, ends[:-1])
    return list(zip(*(np.split(p, cuts) for p in parts)))


def find_long_anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchors of one text, found piece by piece.

    A piece decides the strings that start in it. It is read with what surrounds it, so its anchors are
    those of the whole text; an anchor whose strings start in two pieces is put together again.
    """
    reach, found = LENGTH - GRAM, []
    for first in range(0, len(text) - LENGTH + 1, BLOCK):
        begin, end = max(first - reach, 0), min(first + BLOCK, len(text) - LENGTH + 1)
        places, lows, highs, grams, around = find_anchors([text[begin:end + LENGTH + reach]])[0]
        places, lows, highs = places + begin, np.maximum(lows + begin, first), np.minimum(highs + begin, end - 1)
        mine = lows <= highs
        piece = [x[mine] for x in (places, lows, highs, grams, around)]
        if found and found[-1][0][-1] == piece[0][0]:
            found[-1][2][-1] = piece[2][0]
            piece = [x[1:] for x in piece]
        if len(piece[0]):
            found.append(piece)
    return tuple(np.concatenate(x) for x in zip(*found))


@F.pandas_udf(ANCHORS)
def anchors(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        found, block, size = [], [], 0
        for text in map(_encoded, batch):
            if block and size + len(text) > BLOCK:
                found += find_anchors(block)
                block, size = [], 0
            if len(text) > BLOCK:
                found.append(find_long_anchors(text))
            else:
                block.append(text)
                size += len(text)
        found += find_anchors(block) if block else []
        yield pd.DataFrame(found, columns=ANCHORS.names)


def _ranges(starts: Column) -> Column:
    """Ranges (first, last) of consecutive numbers in a sorted array."""
    firsts = F.filter(starts, lambda x, i: F.coalesce(F.get(starts, i - 1) < x - 1, F.lit(True)))
    lasts = F.filter(starts, lambda x, i: F.coalesce(F.get(starts, i + 1) > x + 1, F.lit(True)))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def _removed(ranges: Column) -> Column:
    """Runs of bytes (start, end) covered by the strings that start in sorted, disjoint ranges."""
    apart = lambda before, after: F.coalesce(before["last"] + LENGTH < after["first"], F.lit(True))
    starts = F.transform(F.filter(ranges, lambda r, i: apart(F.get(ranges, i - 1), r)), lambda r: r["first"])
    ends = F.transform(F.filter(ranges, lambda r, i: apart(r, F.get(ranges, i + 1))), lambda r: r["last"] + LENGTH)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def _kept(text: Column, removed: Column) -> Column:
    """Bytes of a text outside the removed runs."""
    raw, none = text.cast("binary"), F.lit(0)
    piece = lambda start, end: F.hex(F.substring(raw, start + 1, end - start))
    before = F.transform(removed, lambda r, i: piece(F.coalesce(F.get(removed, i - 1)["end"], none), r["start"]))
    return F.unhex(F.concat(F.array_join(before, ""), piece(F.element_at(removed, -1)["end"], F.octet_length(text))))


def _key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key")


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """Anchors of (key, text) whose bucket holds another one."""
    fields = ("places", "lows", "highs", "grams", "surroundings")
    listed = texts.select("key", anchors("text").alias("a"))
    found = stored(listed.select("key", F.inline(F.arrays_zip(*[F.col(f"a.{c}").alias(c) for c in fields]))
                                 .alias("place", "low", "high", "gram", "around")))
    busy = found.groupBy("gram").count().where("count > 1").select("gram")
    return stored(found.join(busy, "gram", "left_semi"))


def shared_strings(pieces: DataFrame) -> DataFrame:
    """Starts (gram, around, shift) of strings that pieces of different surroundings of one anchor share."""
    strings = pieces.withColumn("i", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH))).select(
        "gram", "around", (F.col("first") + F.col("i")).alias("shift"),
        F.xxhash64(F.substring(F.col("piece"), F.col("i") + 1, F.lit(LENGTH))).alias("string"))
    same = Window.partitionBy("gram", "string")
    return (strings.withColumn("least", F.min("around").over(same)).withColumn("most", F.max("around").over(same))
            .where("least <> most").select("gram", "around", "shift"))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """Different texts with repeated strings: key (MD5), text and the ranges in which those strings start."""
    texts = docs.where(F.octet_length("text") >= LENGTH).select(_key(), "text")
    found = repeated_anchors(texts)
    kinds = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "place", "low", "high")).alias("one"))
    several = kinds.groupBy(F.col("gram").alias("of")).agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = stored(kinds.join(several, F.col("gram") == F.col("of"), "left").drop("of"))

    asked = kinds.where("kinds > 1").select("one.*", "gram", "around", (F.col("kinds") > CROWD).alias("crowded")).groupBy("key").agg(
        F.collect_list(F.struct("place", "low", "high", "gram", "around", "crowded")).alias("asked"))
    marked = found.select("key").distinct().join(asked, "key", "left")
    texts = stored(texts.join(marked, "key").dropDuplicates(["key"]))

    piece = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("high") - F.col("low") + LENGTH)
    pieces = texts.select("text", F.inline("asked")).select(
        "gram", "around", "crowded", (F.col("low") - F.col("place")).alias("first"), piece.alias("piece"))
    # Equal strings have equal anchors, so most are compared where their anchors met, without another shuffle.
    # A crowded anchor would be too much for one task: its strings are dealt out one by one.
    shared = shared_strings(pieces.where("not crowded").repartition("gram"))
    if not kinds.where(F.col("kinds") > CROWD).isEmpty():
        shared = shared.union(shared_strings(pieces.where("crowded")))
    shared = shared.groupBy("gram", "around").agg(F.sort_array(F.collect_set("shift")).alias("shifts"))

    kinds = kinds.select("gram", "around", "n").join(shared, ["gram", "around"], "left").where("n > 1 or shifts is not null")
    kinds = kinds.select("gram", "around", F.when(F.col("n") == 1, _ranges(F.col("shifts"))).alias("parts"))
    whole = F.array(F.struct(F.col("low").alias("first"), F.col("high").alias("last")))
    parts = F.transform("parts", lambda r: F.struct((F.col("place") + r["first"]).alias("first"), (F.col("place") + r["last"]).alias("last")))
    ranges = found.join(kinds, ["gram", "around"]).select("key", F.explode(F.coalesce(parts, whole)).alias("range"))
    return texts.select("key", "text").join(ranges.groupBy("key").agg(F.sort_array(F.collect_set("range")).alias("ranges")), "key")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes covered by a string of LENGTH bytes that occurs elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left) and ``removed``, the
    byte offsets of each run removed (NULL for none). Strings never cross documents; a NULL text is
    empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", _key(), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha"))
    cut = repeated_texts(docs).select("key", "text", _removed(F.col("ranges")).alias("removed"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    cut = cut.select("key", "removed", size.alias("n_removed"), F.sha2(_kept(F.col("text"), F.col("removed")), 256).alias("kept_sha"))
    none = F.lit(0).cast("long")
    return rows.join(cut, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce(F.size("removed").cast("long"), none).alias("n_spans"), F.coalesce("kept_sha", "sha").alias("kept_sha256"), "removed")
