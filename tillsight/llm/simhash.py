"""Near duplicates by SimHash fingerprints within a few bits of each other.

Fingerprints are compared through a table of their Hamming distances to reference fingerprints
(pivots): by the triangle inequality, two fingerprints within k bits have distances to every pivot
that differ by k at most, so most pairs are discarded by comparing a few small numbers. Only pairs
that agree in two of k + 2 segments are looked at, which any pair within k bits does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import saved
from tillsight.llm.components import connected_components

# Reference fingerprints, spread over the space by hashing their numbers.
PIVOTS = [xxhash.xxh64_intdigest(str(i), 7) for i in range(8)]

# Fingerprints that share two segments and are compared pair by pair; fuller buckets are linked
# through common neighbours instead, which finds the same links in linear time.
MAX_BUCKET = 500


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit majority fingerprint over word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    parts = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words] if words else []
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(p), 42) for p in parts), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return _signed(int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big"))


def fingerprint(shingle: int = 3) -> Callable[[Column], Column]:
    """Column function giving the SimHash fingerprint of a text."""
    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")
    return fingerprints


def _bucket_links(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of one bucket within ``max_bits`` bits: pivot distances first, then the bits themselves."""
    def distance(side: str, i: int) -> Column:
        return F.shiftright(F.col(f"{side}.pivots"), 8 * i).bitwiseAND(127)

    near = F.col("a.fingerprint") < F.col("b.fingerprint")
    for i in range(len(PIVOTS)):
        near &= F.abs(distance("a", i) - distance("b", i)) <= max_bits
    near &= F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.segments") == F.col("b.segments"))
    return buckets.alias("a").join(buckets.alias("b"), same & near).select("a.fingerprint", F.col("b.fingerprint").alias("other"))


def _common_neighbour_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links within ``max_bits`` bits through a fingerprint halfway between the two.

    Each fingerprint names everything within half the distance, rounded up; those that name the
    same value are linked to the smallest one within half the distance, rounded down.
    """
    flips = [sum(1 << b for b in bits) for r in range(max_bits - max_bits // 2 + 1) for bits in combinations(range(64), r)]
    named = crowded.withColumn("flip", F.explode(F.array(*[F.lit(_signed(f)) for f in flips])))
    named = named.withColumn("between", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hubs = (named.where(F.bit_count("flip") <= max_bits // 2).groupBy(F.col("between").alias("at"))
            .agg(F.min("fingerprint").alias("other")))
    return (named.join(hubs, F.col("between") == F.col("at")).where("fingerprint <> other")
            .select("fingerprint", "other").distinct())


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between different fingerprints within ``max_bits`` bits, enough to connect every such pair."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    kept = [_signed(a | b) for a, b in combinations(masks, 2)]
    fp = F.col("fingerprint")
    pivots = sum(F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(_signed(p)))).cast("long"), 8 * i) for i, p in enumerate(PIVOTS))
    parts = F.array(*[F.struct(F.lit(i).alias("part"), fp.bitwiseAND(F.lit(m)).alias("segments")) for i, m in enumerate(kept)])
    buckets = distinct.select(fp, pivots.alias("pivots"), F.inline(parts))
    full = saved(buckets.groupBy("part", "segments").count().where(F.col("count") > MAX_BUCKET))
    if full.isEmpty():
        return _bucket_links(buckets, max_bits)
    crowded = buckets.join(full, ["part", "segments"], "left_semi").select("fingerprint").distinct()
    return (_bucket_links(buckets.join(full, ["part", "segments"], "left_anti"), max_bits)
            .union(_common_neighbour_links(crowded, max_bits)))


def group_documents(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Component of every fingerprint of (doc_id, fingerprint): the smallest doc_id that links reach."""
    firsts = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    rooted = saved(firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy(F.col("root").alias("of")).agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, F.col("root") == F.col("of")).select(F.col("fingerprint").alias("grouped"), "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document; one row per row of ``docs``.

    Texts without words have fingerprint 0 and are grouped like any other. A component whose
    documents all lack a doc_id has a NULL component_id. Other columns are ignored.
    """
    prints = saved(docs.select("doc_id", fingerprint(shingle)("text").alias("fingerprint")))
    grouped = prints.join(group_documents(prints, max_bits), F.col("fingerprint") == F.col("grouped"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest doc_id, columns unchanged."""
    text = F.xxhash64("text").alias("text_hash")
    prints = saved(docs.select("doc_id", text, fingerprint(shingle)("text").alias("fingerprint")))
    grouped = prints.join(group_documents(prints, max_bits), F.col("fingerprint") == F.col("grouped"))
    roots = F.coalesce(F.col("component_id").cast("string"), F.hex("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    winners = grouped.groupBy(roots).agg(first).select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", text)
    kept = rows.join(winners, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
