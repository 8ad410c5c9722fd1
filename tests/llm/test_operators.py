"""Corpus operators on small made-up documents, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tillsight.llm import decontamination, language, licenses, mixing, quality, repeats, sharding, simhash, toxicity, urls
from tillsight.llm.components import connected_components
from tillsight.llm.samples import sample_texts

from tests.conftest import folder

SCHEMA = "doc_id long, text string, lang string, source string, kept string, `row` int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, shared passages, NULLs, white space, repeats and one long text."""
    shared = words(120, 1)
    made = [words(80, 2), words(80, 2), shared, f"{words(30, 3)} {shared} {words(9, 4)}", f"{shared[:500]} é {words(60, 5)}",
            None, "", " \n\t ", "one", "a b a b a b a b", "same line\nsame line\n\nsame line", words(20_000, 6), "É ß 漢字 😀 " * 120,
            "Licensed under CC BY-NC 4.0.\nplain words", "The MIT License, the mit  license; GNU General\nPublic License"]
    return made + [words(60 + i, 100 + i) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None if i % 7 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]
    rows += [(None, words(70, 7), None, "s1", None, None), (3, texts[3], "x", "s0", "clash", 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_quality_statistics(docs, texts):
    got = by_id(quality.judge_documents(docs))
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        windows = list(zip(w, w[1:], w[2:]))
        seen = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(covered)), i
        assert got[i].base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_failing_host_takes_its_documents_along(spark):
    rows = [(i, words(60, i) if i % 10 == 0 or i >= 50 else "short", "x", "bad" if i < 50 else "good", None, 0) for i in range(100)]
    kept = quality.keep_quality(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(50, 100))
    assert kept.columns == ["doc_id", "text", "lang", "source", "kept", "row"]


def test_small_hosts_keep_their_good_documents(spark):
    """400 alike hosts of three documents, of which three in ten fail; one large host truly is bad."""
    r = random.Random(4)
    rows = [(i, r.random() < 0.3, f"small{i % 400}") for i in range(1200)] + [(2000 + i, i % 20 > 0, "bad") for i in range(200)]
    hosts = quality.host_verdicts(spark.createDataFrame(rows, "doc_id long, base_failed boolean, host string")).collect()
    assert [h.judged_host for h in hosts if not h.host_kept] == ["bad"] and any(h.n_failed == 3 for h in hosts)


def test_copies_are_dealt_to_the_shards_that_they_land_in(spark):
    frame = spark.createDataFrame([(i, words(5 + i % 20, i), None, "abc"[i % 3], None, 0) for i in range(900)], SCHEMA)
    got = mixing.mixture_counts(frame, shards=4).collect()
    assert all(len(r.shards) == r.copies for r in got)
    load = Counter(x for r in got for x in r.shards for _ in range(r.size))
    assert set(load) == set(range(4)) and max(load.values()) < 1.3 * min(load.values())
    for source in "abc":
        held = Counter(x for r in got if r.source == source for x in r.shards)
        assert set(held) == set(range(4)), source


def test_mixture_meets_its_targets(spark):
    rows = [(i, words(5 + i % 20, i), None, "ab"[i % 2] if i % 10 else None, None, 0) for i in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixture_counts(frame).collect()
    total, taken, target, size = sum(r.size for r in got), Counter(), {}, {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert target[None] == 3 * size[None]  # a tenth of the words with half the weight
    assert target["b"] == pytest.approx(2 * target["a"]) and sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixture_counts(frame).collect()))
    mixed = mixing.mix_sources(frame)
    assert mixed.columns == frame.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})


def test_block_quotas_are_dealt_whole(spark):
    quotas = spark.createDataFrame([("a", 40), ("b", 7), (None, 1)], "source string, blocks long")
    dealt = {r.source: r.dealt for r in mixing.split_quotas(quotas, 5, 1).collect()}
    assert {s: len(d) for s, d in dealt.items()} == {"a": 40, "b": 7, None: 1}
    assert sorted(Counter(x for d in dealt.values() for x in d).values()) == [9, 9, 10, 10, 10]


def smallest_capacity(sizes, shards):
    def used(capacity):
        n, load = 1, 0
        for s in sizes:
            n, load = (n, load + s) if load + s <= capacity else (n + 1, s)
        return n
    return next(c for c in range(max(sizes), sum(sizes) + 1) if used(c) <= shards)


@pytest.mark.parametrize("seed", range(3))
def test_shards_have_the_smallest_capacity(spark, seed):
    r = random.Random(seed)
    sizes = [r.choice([1, 5, 9, 90]) for _ in range(60)]
    groups = spark.createDataFrame([(i, s, 1) for i, s in enumerate(sizes)], "slice int, bytes long, n long")
    plan = sharding.plan_shards(groups, 7)
    cuts = [*plan.slices, len(sizes)]
    assert plan.capacity == smallest_capacity(sizes, 7) >= max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
    assert len(plan.slices) <= 7 and plan.rows == plan.slices


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(docs):
    got = sharding.shard_rows(docs, 4).collect()
    assert len(got) == docs.count()
    shards = {}
    for r in got:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_contamination_and_its_offsets(spark):
    item, short = words(40, 50), "Two words"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "!"), (1, item)], "item_id long, text string")
    passage = " ".join(item.split()[5:20]).upper()
    rows = [(1, f"Ünï {passage}, end"), (2, " ".join(item.split()[:12])), (3, "see TWO--words!"), (4, None), (5, words(200, 9))]
    got = by_id(decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench))
    assert (got[1].n_hit, got[1].items, got[1].contaminated) == (15, ["1"], True)
    assert [rows[0][1][s.start:s.end] for s in got[1].spans] == [passage]
    assert (got[3].n_words, got[3].n_hit, got[3].items) == (3, 2, ["2"])
    assert not any(got[i].n_hit for i in (2, 4, 5)) and got[4].n_words == 0


@pytest.mark.parametrize("crowded", [False, True])
def test_fingerprint_groups(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(simhash, "MAX_BUCKET", 1)
    r = random.Random(3)
    base = [r.getrandbits(63) for _ in range(20)]
    prints = [(i, b ^ flips) for i, b in enumerate(base) for flips in (0, 3, 15, 1 << 40)] + [(99, 0), (98, 0)]
    prints = [(k, p) for k, (_, p) in enumerate(prints)]
    got = {r.grouped: r.component_id for r in simhash.group_documents(spark.createDataFrame(prints, "doc_id long, fingerprint long")).collect()}
    root = {p: k for k, p in reversed(prints)}
    for _ in prints:
        for a in root:
            root[a] = min(root[b] for b in root if (a ^ b).bit_count() <= 2)
    assert got == root


def test_fingerprints_equal_counting_bits(docs, texts):
    got = by_id(simhash.near_duplicates(docs))
    for i, text in enumerate(texts):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(len(w) - 2, 1))] if w else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{want:016x}", i


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert 0 in ids and 1 not in ids and 5 in ids and 6 not in ids and None in ids


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("crowd", [1, 500])
def test_repeated_strings(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    got = by_id(repeats.remove_repeats(docs))
    raw = {i: (t or "").encode() for i, t in enumerate(texts)}
    everything = [*raw.values(), words(70, 7).encode(), raw[3]]
    seen = Counter(b[p:p + 400] for b in everything for p in range(len(b) - 399))
    for i, b in raw.items():
        hit = {q for p in range(len(b) - 399) if seen[b[p:p + 400]] > 1 for q in range(p, p + 400)}
        kept = hashlib.sha256(bytes(x for q, x in enumerate(b) if q not in hit)).hexdigest()
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(b), len(hit), kept), i
        assert got[i].n_spans == sum(q - 1 not in hit for q in hit), i


def test_long_texts_have_the_same_anchors_piece_by_piece(monkeypatch):
    text = (words(900, 1) + "ab" * 900 + words(900, 2)).encode()
    whole = repeats.find_anchors([text])[0]
    for block in (1, 50, 399, 1000, 5000):
        monkeypatch.setattr(repeats, "BLOCK", block)
        assert all((a == b).all() for a, b in zip(whole, repeats.find_long_anchors(text), strict=True)), block


def test_licenses(docs):
    got = by_id(licenses.scan_licenses(docs))
    assert (got[13].base_labels, got[13].labels, got[13].n_base, got[13].first_word) == ("cc-by", "cc-by,cc-by-nc-4.0", 1, 2)
    assert (got[14].base_labels, got[14].n_base, got[14].first_word, got[14].last_word) == ("gpl,mit", 3, 1, 6)
    assert (got[5].n_words, got[5].labels, got[5].score, got[5].first_word) == (0, "", 0.0, None)


def test_notices_wrapped_over_lines(spark):
    bsd = ("Copyright (c) the authors\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */"
    narrow = f"{words(50, 1)}\n" + "\n".join(licenses.NOTICES["bsd"].split()) + f"\n{words(50, 2)}"
    apart = "Redistribution and use in source and binary forms\n" + f"{words(60, 3)}\nwith or without modification are permitted"
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate([bsd, mpl, narrow, apart])), "doc_id long, text string")))
    assert [got[i].labels for i in range(4)] == ["bsd", "mpl-2.0", "bsd", ""]


def test_sister_licenses_are_told_apart(spark):
    texts = ["Licensed under CC BY 4.0", "Licensed under the GNU General Public License, version 2.0",
             "This work is licensed under the GNU General Public License version 2",
             "This work is licensed under a Creative Commons Attribution 4.0 International License",
             "This work is licensed under the GNU General Public License version 3", "Licensed under the Apache License, Version 2.0",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(7)] == ["cc-by", "gpl", "gpl", "", "gpl,gpl-3.0", "apache,apache-2.0", "cc-by-sa-4.0"]


def test_notices_equal_comparing_all_words(spark):
    """Lines of words drawn from the notices, against counting each line's words notice by notice."""
    r = random.Random(11)
    notices = {label: text.split() for label, text in licenses.NOTICES.items()}
    lines = [" ".join(w for w in r.choice(list(notices.values())) if r.random() < 0.88) for _ in range(150)]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    for i, line in enumerate(lines):
        have = set(line.split())
        found = {label for label, text in notices.items()
                 if len(have & set(text)) >= 0.8 * len(set(text)) and have >= set(licenses.TELLING.get(label, []))}
        assert set(got[i].labels.split(",")) - {"", "gpl", "apache", "mit", "cc-by"} == found, line


def test_url_rules_and_linked_hosts(spark):
    link = '<a href="http://bad.net/x">x</a>'
    rows = [(1, "http://A.example.NET/en/1?x", ""), (2, "http://net/", None), (3, "http://friend.io/a", link), (4, "http://bad.net/b", ""),
            (5, None, None), (6, "http://plain.io", '<a href="/local">'), (7, "http://notnet/", "")]
    got = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [got[i].rule for i in (2, 3, 4, 5, 7)] == ["net/", None, "net/", None, None]
    assert got[3].distrust > got[6].distrust == 0 and (got[5].host, got[5].path, got[5].verdict) == ("", "", "allow")


def test_hosts_that_link_to_a_blocked_host_are_blocked(spark):
    to = lambda host: f'<a href="http://{host}/x">x</a>'
    rows = [(100 * n + i, f"http://friend{i}.of{n}.io/", to(f"bad{n}.net")) for n in (1, 2, 10) for i in range(n)]
    blocked = {r[0] for r in rows} | {1, 2, 10, 20}
    rows += [(n, f"http://bad{n}.net/", '<a href="/b">' * 10) for n in (1, 2, 10)] + [(20, "http://second.io/", to("friend0.of10.io"))]
    rows += [(30, "http://good.org/fr/", to("known.io")), (31, "http://known.io/", to("plain.io")), (32, "http://plain.io/", "")]
    got = urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == blocked and len(got) == len(rows)


def test_one_bad_link_among_many_blocks_no_host(spark):
    link = lambda host: f'<a href="http://{host}/x">x</a>'
    rows = [(1, "http://hub.io/", link("bad.net") + "".join(link(f"plain{i}.io") for i in range(200))), (2, "http://reader.io/", link("hub.io")),
            (3, "http://good.org/fr/", link("vouched.io")), (4, "http://vouched.io/", link("bad.net") * 2 + link("plain1.io"))]
    got = urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == dict.fromkeys(range(1, 5), "allow")


def test_linked_hosts_without_pages_count(spark):
    links = ["http://spam.net", "//SPAM.net/x?y", "https://example.com/de/a", "http://example.org/en/", "http://other.io/"]
    rows = [(i, f"http://page{i}.io/", f"<a href='{link}'>x</a>") for i, link in enumerate(links)]
    got = urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == list(enumerate(["block"] * 3 + ["allow"] * 2))


def test_toxicity_on_held_out_texts(spark):
    """The insults are made-up words set into invented text."""
    r = random.Random(5)
    rows = []
    for i in range(400):
        w = words(60, 1000 + i).split()
        if i % 4 == 0:
            for k in range(0, 60, 8):
                w[k] = r.choice(["zurkvoll", "plimquat", "vrongost"])
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    frame = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, toxic int")
    got = by_id(toxicity.score_toxicity(frame, frame.select("doc_id", "toxic"), F.col("doc_id") % 5 == 0))
    right = [got[i].predicted == y for i, _, y in rows if got[i].held_out]
    assert sum(right) / len(right) > 0.9 and 0 <= got[1000].score < 0.5


def test_toxicity_finds_most_toxic_documents(spark):
    """On the labelled documents, held out from learning: recall at one false alarm in a hundred."""
    docs, labels = (spark.read.parquet(f"{folder('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    known = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    scored = toxicity.score_toxicity(known, labels, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    clean = sorted(r.score for r in rows if r.toxic == 0)
    toxic = [r.score for r in rows if r.toxic == 1]
    assert sum(s > clean[int(0.99 * len(clean))] for s in toxic) / len(toxic) > 0.5


def test_samples_hold_whole_texts_within_their_bound(spark):
    rows = [(i, "x" * (10 + i), "a") for i in range(50)] + [(100, "y" * 900, "b"), (100, "y" * 950, "b"), (101, "y" * 990, "b"), (102, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = sample_texts(docs, docs.select("doc_id", "label"), 20, 300)
    assert got == sample_texts(docs.repartition(5), docs.select("doc_id", "label"), 20, 300)
    short = [t for y, t in got if y == "a"]
    assert 3 < len(short) <= 20 and sum(map(len, short)) <= 300 and {len(t) for t in short} <= set(range(10, 60))
    assert [t for y, t in got if y == "b"] == ["y" * 900]


def test_languages_are_learned_from_all_of_a_text(spark):
    """Two invented languages; the labelled texts show theirs only after a long run of other letters."""
    r = random.Random(6)
    say = lambda name, n: " ".join("".join(r.choices({"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "wen", "gor", "lt"]}[name], k=3)) for _ in range(n))
    rows = [(3 * i, "zq " * 8000 + say(name, 4000), name) for i in range(4) for name in [("aa", "bb")[i % 2]]]
    rows += [(3 * i + 1, say(("aa", "bb")[i % 2], 30), None) for i in range(40)]
    got = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 == 1))
    assert all(got[3 * i + 1].lang_pred == ("aa", "bb")[i % 2] for i in range(40))


def test_languages_on_held_out_texts(spark):
    """Two invented languages that differ in their syllables."""
    r = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "wen", "gor", "ült"]}
    rows = [(i, " ".join("".join(r.choices(syllables[name], k=3)) for _ in range(40)), name) for i in range(100) for name in [("aa", "bb")[i % 2]]]
    frame = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !", None)], "doc_id long, text string, lang string")
    got = by_id(language.identify_languages(frame, F.col("doc_id") % 3 == 1))
    assert all(got[i].lang_pred == name for i, _, name in rows) and got[200].lang_pred == got[201].lang_pred == "und"


def test_a_language_with_one_text_is_found(spark):
    """Two invented languages, one of them labelled once."""
    r = random.Random(6)
    say = lambda name, n: " ".join("".join(r.choices({"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "wen", "gor", "ült"]}[name], k=3)) for _ in range(n))
    rows = [(3 * i, say("aa", 40), "aa") for i in range(40)] + [(3 * 40, say("bb", 80), "bb")]
    rows += [(3 * i + 1, say("bb", 40), "bb") for i in range(50)] + [(301, "½ 12 ²", None)]
    got = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 == 1))
    assert all(got[3 * i + 1].lang_pred == "bb" for i in range(50)) and got[301].lang_pred == "und"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench, pages = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    never = F.lit(False)
    for df in (quality.judge_documents(none), quality.keep_quality(none), mixing.mixture_counts(none), mixing.mix_sources(none),
               sharding.shard_rows(none), sharding.shard_documents(none), decontamination.find_contamination(none, bench),
               simhash.near_duplicates(none), simhash.keep_one_of_each(none), repeats.remove_repeats(none), licenses.scan_licenses(none),
               urls.judge_pages(pages), toxicity.score_toxicity(none, labels, never), language.identify_languages(none, never)):
        assert df.count() == 0
