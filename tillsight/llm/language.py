"""Language identification by cross-parsing.

A text is read with a language's suffix automaton, which knows every substring of a labelled sample:
each phrase is the longest match found there, then the next phrase begins. A text in the sample's
language needs few phrases. Phrase counts are divided by what the language needs for texts of its
own, and the smallest wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.samples import sample_texts

# Bounds of the labelled sample: texts per language, characters of all of them, bytes per automaton.
SAMPLE_TEXTS, SAMPLE_CHARS, AUTOMATON_BYTES = 60, 400_000, 12_000
STRETCH = 400

# Texts are read in pieces of this size side by side; at most as many bytes at once as a block has.
PIECE, BLOCK = 512, 8_000_000


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transition table of the suffix automaton of a sequence; -1 where a match ends."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
    table = np.full((len(moves), symbols), -1, dtype=np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


def evenly_drawn(text: np.ndarray, size: int) -> np.ndarray:
    """At most ``size`` symbols, in stretches taken at equal distances from the whole text."""
    if len(text) <= size:
        return text
    starts = np.linspace(0, len(text) - STRETCH, size // STRETCH).astype(int)
    return np.concatenate([text[i:i + STRETCH] for i in starts])


@dataclass
class LanguageModel:
    """Symbols of the 256 byte values, one automaton per language, and phrases per byte of its own texts."""

    names: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    rates: np.ndarray

    def read(self, text: str | None) -> np.ndarray:
        return self.symbols[np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text (row) needs in each language (column)."""
        counts, pad = np.zeros((len(texts), len(self.names))), self.tables[0].shape[1] - 1
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // PIECE) for t in texts])
        step = BLOCK // PIECE
        pieces = (t[i:i + PIECE] for t in texts for i in range(0, len(t), PIECE))
        for first in range(0, len(owner), step):
            here = owner[first:first + step]
            grid = np.full((PIECE, len(here)), pad, dtype=np.uint8)
            for k in range(len(here)):
                piece = next(pieces)
                grid[:len(piece), k] = piece
            for j, table in enumerate(self.tables):
                state, ended = np.zeros(len(here), dtype=np.int32), np.ones(len(here))
                for column in grid:
                    state = table[state, column]
                    stuck = np.flatnonzero(state < 0)
                    ended[stuck] += 1
                    state[stuck] = np.maximum(table[0, column[stuck]], 0)
                counts[:, j] += np.bincount(here, weights=ended, minlength=len(texts))
        return counts


def fit_languages(samples: list[tuple[str, str]]) -> LanguageModel:
    """One automaton per language from half of its sample; the other half gives its phrase rate.

    A language with a single text is fitted on the halves of that text.
    """
    names = sorted({name for name, _ in samples})
    read = [np.frombuffer(t.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8) for _, t in samples]
    used = np.unique(np.concatenate(read or [np.zeros(0, np.uint8)]))
    symbols = np.zeros(256, dtype=np.uint8)
    letters = [b for b in used.tolist() if chr(b).isalpha() or b >= 128 or b == 32]
    symbols[letters] = np.arange(1, len(letters) + 1)
    model = LanguageModel(names, symbols, [], np.ones(len(names)))
    own = {}
    for name in names:
        texts = [symbols[t] for (n, _), t in zip(samples, read) if n == name]
        if len(texts) == 1:
            texts = np.array_split(texts[0], 2)
        table = suffix_automaton(evenly_drawn(np.concatenate(texts[::2]), AUTOMATON_BYTES), len(letters) + 2)
        table[:, -1] = np.arange(len(table))  # padding changes nothing
        model.tables.append(table)
        own[name] = texts[1::2] or texts
    for j, name in enumerate(names):
        model.rates[j] = model.phrases(own[name])[:, j].sum() / max(sum(map(len, own[name])), 1)
    return model


def language(model: LanguageModel) -> Callable[[Column], Column]:
    """Column function giving the language of a text and the winner's lead over the second, from 0 to 1."""
    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            known = [i for i, t in enumerate(batch) if t and any(map(str.isalpha, t))] if model.names else []
            if known:
                needed = np.sort(relative := model.phrases([model.read(batch.iloc[i]) for i in known]) / model.rates, axis=1)
                names[known] = np.array(model.names, dtype=object)[relative.argmin(axis=1)]
                scores[known] = 1 - needed[:, 0] / needed[:, 1] if len(model.names) > 1 else 1.0
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return languages


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score.

    Learns from text and lang of documents that are not held out. Texts that are NULL or have no
    letter, and all texts if nothing is labelled, are ``und`` with score 0. Other columns are ignored.
    """
    known = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(sample_texts(docs, known, SAMPLE_TEXTS, SAMPLE_CHARS))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")
