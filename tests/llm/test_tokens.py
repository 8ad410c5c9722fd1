"""Token alignment on made-up texts, against encoding each text whole and comparing sets of offsets."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillsight.llm import tokens


@pytest.fixture(scope="module")
def files():
    return tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pair(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return tokens.TokenizerPair(a.read(), b.read())


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    characters = [*"aberst", *"  '.,1S", "\n", "\t", "é", "漢", "😀", " ", "\x1c", "　", "<s>", "'s", " the", " and"]
    made = ["".join(r.choices(characters, k=r.randint(1, 60))) for _ in range(200)]
    return made + [None, "", " ", "   ", "end  ", "one", "a ▁ b", "<|endoftext|> </s> <0x41>", "x" * 3000, "漢字" * 900, "plain words again " * 500]


def aligned(pair, text):
    """Ids, groups and linked id pairs of a text."""
    if not text:
        return None
    ids = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    ends = []
    for side, table in zip(ids, (pair.bytes_a, pair.bytes_b)):
        if b"".join(table[i] for i in side) != f" {text}".encode():
            return None
        ends.append(np.cumsum([len(table[i]) for i in side]).tolist())
    groups, links, first = [], [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        last = [e.index(end) + 1 for e in ends]
        groups.append("|".join(",".join(map(str, side[a:b])) for side, a, b in zip(ids, first, last)))
        links.append((ids[0][last[0] - 1], ids[1][last[1] - 1]))
        first = last
    return len(ids[0]), len(ids[1]), groups, links


@pytest.mark.parametrize("part_words", [3, 100_000])
def test_alignment(spark, pair, files, texts, part_words, monkeypatch):
    monkeypatch.setattr(tokens, "PART_WORDS", part_words)
    got = [tokens.align(pair, text) for text in texts]
    for text, (n_a, n_b, n_groups, digest, pairs, times) in zip(texts, got):
        expected = aligned(pair, text)
        if expected is None:
            assert (n_a, n_b, n_groups, digest, len(pairs)) == (0, 0, 0, "", 0), text
        else:
            assert (n_a, n_b, n_groups) == (*expected[:2], len(expected[2])), text
            assert digest == hashlib.sha256(";".join(expected[2]).encode()).hexdigest()
            assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), times.tolist())} == Counter(expected[3])


def test_links_are_scored_over_the_corpus(spark, pair, files, texts):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "y")], "doc_id long, text string, pairs string")
    got = {r.doc_id: r for r in tokens.align_tokens(frame.repartition(3), *files).collect()}
    links = {i: (aligned(pair, t) or (0, 0, [], []))[3] for i, t in [*enumerate(texts), (None, "one")]}
    counts = Counter(x for each in links.values() for x in each)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    assert {i: (r.n_links, r.n_best, r.count_sum) for i, r in got.items()} == {
        i: (len(each), sum(counts[x] == most[x[1]] for x in each), sum(counts[x] for x in each)) for i, each in links.items()}


def test_common_ends():
    r = random.Random(5)
    for size in (1, 5, 300):
        for share in (0.3, 0.95, 1):
            a, b = (sorted({size, *(x for x in range(1, size) if r.random() < share)}) for _ in range(2))
            found = tokens.common_ends(np.array(a), np.array(b))
            assert [a[i] for i in found[0]] == [b[j] for j in found[1]] == sorted(set(a) & set(b))


def test_no_documents(spark, files):
    assert tokens.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
