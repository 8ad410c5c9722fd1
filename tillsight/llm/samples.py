"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import saved


def sample_texts(docs: DataFrame, labelled: DataFrame, per_label: int, max_chars: int) -> list[tuple[object, str]]:
    """(label, text) of at most ``per_label`` documents of each label of (doc_id, label), texts whole.

    Documents are picked in the order of a hash of their id. Those that would take a label's texts
    over ``max_chars`` characters are passed over; a label of which none fits has its shortest text.
    Of several texts of one id the first in order counts. NULL labels and texts are left out.
    Spark cuts each label's documents before it ranks them if ``per_label`` is at most 1,000.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.where("label is not null and doc_id is not null").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_label).select("place", "doc_id", "label").collect())
    label = {r.doc_id: r.label for r in sorted(picked, key=str)}
    if not label:
        return []
    place = {r.doc_id: r.place for r in picked}
    texts = saved(docs.where(F.col("doc_id").isin(list(label)) & F.col("text").isNotNull()).groupBy("doc_id").agg(F.min("text").alias("text")))
    sizes = sorted(texts.select("doc_id", F.length("text").alias("chars")).collect(), key=lambda r: (place[r.doc_id], r.doc_id))
    room, chosen = defaultdict(lambda: max_chars), {}
    for r in sizes:
        if r.chars <= room[label[r.doc_id]]:
            room[label[r.doc_id]] -= r.chars
            chosen[r.doc_id] = label[r.doc_id]
    for r in sorted(sizes, key=lambda r: (r.chars, r.doc_id)):
        if label[r.doc_id] not in chosen.values():
            chosen[r.doc_id] = label[r.doc_id]
    found = texts.where(F.col("doc_id").isin(list(chosen))).collect()
    return [(label[r.doc_id], r.text) for r in sorted(found, key=lambda r: (str(label[r.doc_id]), place[r.doc_id], r.doc_id))]
