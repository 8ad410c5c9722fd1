"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on the stretches that set toxic
text apart. Every window of a text is compressed with the ordinary dictionary and with both; where
the toxic one saves bytes, the window resembles toxic text. A logistic calibration turns the savings
of a text into a score.

Texts are compressed as overlapping groups of three letters. A shared word then saves three bytes a
letter, while chance matches of two or three letters save nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.samples import sample_texts

# Letters of a window and between the starts of two windows; letters that make a group.
WINDOW, STEP, GROUP = 32, 16, 3
GRAM, CONTEXT = 6, 6

# Bounds of the labelled sample: texts per label, and characters of all texts of a label.
SAMPLE_TEXTS, SAMPLE_CHARS = 1000, 4_000_000
TOXIC_BYTES, ORDINARY_BYTES, PIECE = 3000, 9000, 200


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _gram_counts(texts: list[bytes]) -> Counter:
    """Number of different contexts of each byte gram; copies of a passage add no context."""
    seen = {t[i - CONTEXT:i + GRAM] for t in texts for i in range(CONTEXT, len(t) - GRAM + 1)}
    return Counter(x[CONTEXT:] for x in seen)


def _grouped(text: bytes) -> bytes:
    """Each run of ``GROUP`` letters of a text, one after another."""
    letters = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(letters, GROUP).tobytes() if len(letters) >= GROUP else text


def toxic_stretches(toxic: list[bytes], ordinary: list[bytes], min_share: float = 0.05, ratio: float = 30) -> list[bytes]:
    """Stretches of toxic text made of grams that are common there and rare in ordinary text."""
    here, there = _gram_counts(toxic), _gram_counts(ordinary)
    marked = {g for g, n in here.items() if n >= max(4, min_share * len(toxic)) and n * len(ordinary) > ratio * there[g] * len(toxic)}
    found = []
    for text in toxic:
        start = None
        for i in range(len(text) - GRAM + 2):
            if text[i:i + GRAM] in marked:
                start = i if start is None else start
            elif start is not None:
                found.append(text[start:i + GRAM - 1])
                start = None
    return found


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of the samples; samples too few to train on are taken as they are."""
    samples = [_grouped(s) for s in samples]
    try:
        return zstandard.train_dictionary(size, samples, k=48, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, and the calibration of the savings."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=4, write_content_size=False, write_dict_id=False, write_checksum=False)
        kind = zstandard.DICT_TYPE_RAWCONTENT
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d.ljust(64, b"\n"), dict_type=kind),
                                         compression_params=plain) for d in (self.ordinary, self.ordinary + self.toxic)]

    def savings(self, text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """Features of a text: the largest saving of a window, and how common savings of each size are."""
        ordinary, toxic = (c.compress for c in compressors)
        text = _grouped(text)
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in
                          (text[i:i + GROUP * WINDOW] for i in range(0, max(len(text) - GROUP * STEP, 1), GROUP * STEP))])
        more = np.maximum(saved - 4, 0)
        return np.array([saved.max() / 10, 10 * more.mean(), saved.mean(), *(10 * (saved >= n).mean() for n in (4, 7, 10)),
                         np.log1p(more.sum() / np.sqrt(len(saved))), np.log1p((saved >= 7).sum()), 1.0])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def fit_toxicity(samples: list[tuple[int, str]], toxic_share: float) -> ToxicityModel:
    """Fit the dictionaries on one half of the labelled texts and the calibration on the other.

    The halves hold each label equally, so the calibration weighs rows to the corpus's toxic
    share. Without texts of both labels every score is near 0.
    """
    texts = [[_bytes(t) for y, t in samples if y == label] for label in (0, 1)]
    model = ToxicityModel(b"", b"", np.array([0.0] * 8 + [-30.0]))
    if min(map(len, texts)) < 4:
        return model
    ordinary, toxic = (t[::2] for t in texts)
    model.toxic = train_dictionary(toxic_stretches(toxic, ordinary), TOXIC_BYTES)
    model.ordinary = train_dictionary([t[i:i + PIECE] for t in ordinary for i in range(0, len(t), PIECE)], ORDINARY_BYTES)
    compressors = model.compressors()
    rest = [(y, t) for y in (0, 1) for t in texts[y][1::2]]
    x, y = np.array([model.savings(t, compressors) for _, t in rest]), np.array([label for label, _ in rest], dtype=float)
    row = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    model.weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of a ridge-regularised logistic regression
        p = model.score(x)
        slope = x.T @ (row * (y - p)) - 0.1 * model.weights
        model.weights = model.weights + np.linalg.solve((x.T * (row * p * (1 - p))) @ x + 0.1 * np.eye(x.shape[1]), slope)
    return model


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """Column function that scores a text from 0 to 1."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = model.compressors()
        for batch in texts:
            features = [model.savings(_bytes(t), compressors) for t in batch]
            yield pd.Series(model.score(np.array(features).reshape(len(features), len(model.weights))))
    return scores


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, and predicted (1 from a score of 0.5).

    Learns from ``labels`` (doc_id, toxic) of documents that are not held out. NULL and empty texts
    are scored as a text without toxic windows. Other columns are ignored.
    """
    known = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    share = min(max(known.agg(F.avg("label")).first()[0] or 0.0, 0.01), 0.99)
    model = fit_toxicity(sample_texts(docs, known, SAMPLE_TEXTS, SAMPLE_CHARS), share)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
