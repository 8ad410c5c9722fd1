"""Finding license statements: fixed phrases, and text blocks that contain most of a notice's words.

The second part is an exact set-similarity join. Words are put in one global order, rarest first.
A block that has enough of a notice's words must share a word with the notice's first few (prefix
filter), be long enough (length filter), and have enough words left after the first shared one
(positional filter). Only blocks that pass are compared in full. A block is a line of text, or a window of words
regardless of lines; every run of words as long as the longest notice lies in one of the windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import saved

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Customary notices by which a work states its license.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# Words without which a notice is that of another license of the same family.
TELLING = {
    "apache-2.0": ["apache", "2"],
    "cc-by-nc-4.0": ["cc", "nc"],
    "cc-by-sa-4.0": ["sharealike"],
    "gpl-3.0": ["gnu", "3"],
    "mpl-2.0": ["mozilla"],
}


def _needed(words: set[str], containment: float) -> int:
    return math.ceil(containment * len(words) - 1e-9)


def _blocks(notices: dict[str, str], containment: float) -> Column:
    """Words of the notices in each block of ``text``, for the blocks that may have enough of them.

    A block without any of a notice's longest words, as many as it may lack and one more, lacks too many.
    """
    sets = [set(text.split()) for text in notices.values()]
    known = F.array(*map(F.lit, sorted(set().union(*sets))))
    needed = [_needed(words, containment) for words in sets]
    marks = set().union(*(sorted(words, key=lambda w: (-len(w), w))[:len(words) - n + 1] for words, n in zip(sets, needed)))
    longest = max(len(text.split()) for text in notices.values())
    text = F.lower(F.coalesce("text", F.lit("")))
    lines = F.transform(F.split(text, "\n"), lambda x: F.array_intersect(known, F.split(x, SEPARATORS)))

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(longest))
        return F.transform(starts, lambda i: F.array_intersect(known, F.slice(words, i, 2 * longest)))

    # The array of one makes the text be split once, not once a window.
    across = F.flatten(F.transform(F.array(F.split(text, SEPARATORS)), windows))
    return F.filter(F.concat(lines, across), lambda x: (F.size(x) >= min(needed)) & F.arrays_overlap(x, F.array(*map(F.lit, sorted(marks)))))


def _phrase_columns(docs: DataFrame) -> DataFrame:
    """Add n_words, n_base, first_word, last_word and base_labels (an array).

    Each word stands between spaces of its own, so that phrases are plain substrings. Lower-casing
    beyond A-Z neither joins nor splits words and makes no letter of the phrases.
    """
    padded = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS, "  "), F.lit(" "))
    docs = docs.withColumn("_line", padded)
    words = lambda part: F.regexp_count(part, F.lit("[^ ]++")).cast("long")
    docs = docs.withColumn("n_words", words(F.col("_line")))
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        found = F.lit(f" {phrase.replace(' ', '  ')} ")
        there = F.contains("_line", found)
        places.append(F.when(there, (F.length("_line") - F.length(F.replace("_line", found, F.lit("")))) / F.length(found)).otherwise(0))
        firsts.append(F.when(there, words(F.substring_index("_line", f" {phrase.replace(' ', '  ')} ", 1))))
        after = words(F.substring_index("_line", f" {phrase.replace(' ', '  ')} ", -1))
        lasts.append(F.when(there, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    return docs.select("*", sum(places).cast("long").alias("n_base"), F.least(*firsts).alias("first_word"),
                       F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("base_labels")).drop("_line")


def notice_matches(blocks: DataFrame, notices: dict[str, str], containment: float) -> DataFrame:
    """Join (row, block, words) to the notices of which they contain enough; adds notice and share.

    ``words`` holds the block's distinct words that occur in any notice. A block must also have the words
    that tell a notice from its sisters.
    """
    sets = {label: set(text.split()) for label, text in notices.items()}
    counts = {r.word: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(set().union(*sets.values()), key=lambda w: (counts.get(w, 0), w))
    index = []
    for label, words in sets.items():
        ranked, need = [w for w in order if w in words], _needed(words, containment)
        for i, word in enumerate(ranked[:len(ranked) - need + 1]):
            index.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("notice"), F.lit(len(ranked) - i).alias("left"),
                                  F.lit(need).alias("need"), F.array(*map(F.lit, ranked)).alias("notice_words"),
                                  F.array(*map(F.lit, TELLING.get(label, []))).cast("array<string>").alias("telling")))
    prefixes = blocks.sparkSession.range(1).select(F.inline(F.array(*index)))
    ranked = blocks.withColumn("words", F.array_intersect(F.array(*map(F.lit, order)), "words"))
    tokens = ranked.select("row", "block", "words", F.posexplode("words").alias("place", "word"))
    left = F.least("left", F.size("words") - F.col("place"))
    candidates = tokens.join(F.broadcast(prefixes), "word").where((F.size("words") >= F.col("need")) & (left >= F.col("need")))
    shared = F.size(F.array_intersect("words", "notice_words"))
    told = F.size(F.array_except("telling", "words")) == 0
    return (candidates.where((shared >= F.col("need")) & told)
            .select("row", "block", "notice", (shared / F.size("notice_words")).alias("share")).distinct())


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = 0.8) -> DataFrame:
    """License phrases and notices of every document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest
    and largest start), base_labels, labels (with the notices'; comma-joined) and score: 1 for a
    phrase, else the largest share of a notice's words in one block. NULL texts are empty. Other
    columns are ignored.
    """
    scanned = _phrase_columns(docs.select("doc_id", "text")).withColumn("blocks", _blocks(notices, containment)).drop("text")
    scanned = saved(scanned).withColumn("row", F.monotonically_increasing_id())
    matches = notice_matches(scanned.select("row", F.posexplode("blocks").alias("block", "words")), notices, containment)
    found = matches.groupBy("row").agg(F.collect_set("notice").alias("notices"), F.max("share").alias("share"))
    labels = F.array_union("base_labels", F.coalesce("notices", F.array().cast("array<string>")))
    joined = lambda names: F.array_join(F.sort_array(names), ",")
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base_labels")).alias("base_labels"),
        joined(labels).alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
