"""Quality rules: per-text rules, and a verdict on each host from how often its texts fail them.

A host with few documents says little about itself, so its failure rate is shrunk towards the
rate of all hosts with a beta prior fitted to the spread of the hosts' rates. Documents of a host
whose shrunk rate is too high are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import WORD, join_lookup, saved, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``stats``: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    Word windows found twice are seen by sorting one number per window: its hash in the high bits,
    its position in the low bits, as many as the text needs. NULL texts have zeros.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    n, bits = F.size("_words"), F.col("_bits")
    split = docs.withColumn("_words", F.regexp_extract_all(column, F.lit(WORD), F.lit(0))).withColumn("_bits", F.length(F.bin(n)))

    def window(i: Column) -> Column:
        hashed = F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
        return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

    starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    sorted_windows = split.withColumn("_windows", F.sort_array(F.transform(starts, window)))

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def same(x: Column, y: Column) -> Column:
        """Equal hashes, and equal words too: the longer a text, the fewer bits its hashes have."""
        a, b = (v.bitwiseAND(mask).cast("int") for v in (x, y))
        found = F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)
        for i in range(3):
            found &= F.get("_words", a + i) == F.get("_words", b + i)
        return found

    repeated = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)) | same(x, F.get("_windows", i - 1)))
    places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(places, F.struct(zero.alias("end"), zero.alias("words")), lambda a, p: F.struct(
        (p + 3).alias("end"), (a["words"] + 3 - F.greatest(a["end"] - p, zero)).alias("words")))["words"]
    lines = F.filter(F.split(column, "\n"), lambda x: x.rlike(WORD))
    lined = sorted_windows.withColumn("_lines", lines)
    return lined.withColumn("stats", F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace(column, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(column, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))).drop("_words", "_bits", "_windows", "_lines")


def base_failed(stats: str = "stats") -> Column:
    """Too short, or mostly made of word windows that repeat."""
    return ((F.col(f"{stats}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{stats}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{stats}.n_words")))


def host_verdicts(judged: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Failure rate, shrunk rate and verdict of every host; ``judged`` has host and base_failed.

    Hosts differ as far as two documents of one host fail together more often than chance brings
    about. That correlation fixes the prior's weight: the rates of small hosts scatter even if all
    hosts are alike, which says nothing about them. A correlation within its standard error of 0 is
    taken as that error, so that a host with many documents can always speak for itself.
    """
    hosts = saved(judged.where("host is not null").groupBy(F.col("host").alias("judged_host"))
                  .agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")))
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    both = F.when(n > 1, failed * (failed - 1) / (n * (n - 1)))
    mean, paired, together, error = hosts.agg(
        F.avg(failed / n), F.avg(F.when(n > 1, failed / n)), F.avg(both), F.stddev(both) / F.sqrt(F.count(both))).first()
    mean, chance = mean or 0.0, (paired or 0.0) * (1 - (paired or 0.0))
    correlation = max(together - paired ** 2, error or 0.0) / chance if chance else 1.0
    weight = 1 / min(max(correlation, 1e-6), 1.0) - 1
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_kept", shrunk <= max_failures)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Statistics and verdict of every document.

    Returns doc_id, the five statistics, base_failed, host_rate and kept. Documents without a host
    are judged by their text alone. Other columns of ``docs`` are ignored.
    """
    judged = text_statistics(docs.select("doc_id", F.col(host).alias("host"), "text")).drop("text")
    judged = saved(judged.withColumn("base_failed", base_failed()))
    joined = join_lookup(judged, host_verdicts(judged), F.col("host") == F.col("judged_host"), "left")
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return joined.select("doc_id", "stats.*", "base_failed", "host_rate", kept.alias("kept"))


def keep_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass both their own rules and their host's verdict, columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = text_statistics(docs.select(row, F.col(host).alias("host"), "text")).drop("text")
    judged = stored(judged.select("row", "host", base_failed().alias("base_failed")))
    bad = host_verdicts(judged.select("host", "base_failed")).where("not host_kept")
    return (join_lookup(judged.where("not base_failed"), bad, F.col("host") == F.col("judged_host"), "left_anti")
            .select("row.*"))
