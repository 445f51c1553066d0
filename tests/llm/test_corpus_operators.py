"""Corpus operators against direct computations on small texts that the tests make up."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from traycount.llm import chat, exact_duplicates, katz, language, licences, mixing, near_duplicates, packing, quality, repeats

DOC = "doc_id long, text string, lang string, source string, place string"
VOWELS = {"en": "aeiou", "fi": "äöyüi"}


def made_up(n=160, seed=5):
    """Random words in two invented languages, with copies, edited copies and shared passages, and odd rows."""
    r = random.Random(seed)
    words = {k: ["".join(r.choice("bdkmnrst") + r.choice(v) for _ in range(r.randint(1, 3))) for _ in range(300)] for k, v in VOWELS.items()}
    passage = r.choices(words["en"], k=30)
    rows = []
    for i in range(n):
        lang = r.choice(["en", "fi"])
        text = r.choices(words[lang], k=r.randint(15, 120))
        if i % 5 == 1:
            text[5:5] = passage[: r.randint(15, 30)]
        if i % 7 == 3 and i > 20:
            text, lang = rows[i - 9][1].split(" "), rows[i - 9][2]
            text[r.randrange(len(text))] = "changed"
        if i % 11 == 4:
            text, lang = rows[i - 3][1].upper().split(" "), rows[i - 3][2]
        rows.append((i, " ".join(text), lang, f"s{i % 3}", "x"))
    odd = [None, "", " \t\n", "one", "One", "a b", "12 34 %%", "é中 " * 30, "long " * 20000, "aa bb cc dd ee ff AA BB CC DD EE FF gg"]
    return rows + [(1000 + k, t, None if k % 2 else "en", None, None) for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def folded(text):
    return (text or "").encode().lower()


def test_language_of_held_out_texts(docs, empty):
    model = language.fit_languages(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r for r in language.predict_languages(docs.withColumn("score", F.lit("clash")), model).collect()}
    held = [r for r in found.values() if r.doc_id < 1000 and r.doc_id % 3 == 1]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[1000 + k].lang_pred for k in (0, 1, 2, 6)] == ["und"] * 4
    nothing = language.fit_languages(empty)
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}


def test_every_one_of_many_languages_is_learnt(spark):
    """Each of 230 made-up languages has its own three letters."""
    r, alphabet = random.Random(1), [chr(c) for c in range(0x4E00, 0x4E00 + 690)]
    text = lambda k: " ".join("".join(r.choices(alphabet[3 * k : 3 * k + 3], k=3)) for _ in range(30))
    learnt = spark.createDataFrame([(text(k), f"l{k}") for k in range(230) for _ in range(2)], "text string, lang string")
    asked = spark.createDataFrame([(text(k), f"l{k}") for k in range(230)], "text string, lang string")
    model = language.fit_languages(learnt)
    assert len(model.languages) == 230
    assert all(x.lang == x.lang_pred and x.score > 0.5 for x in language.predict_languages(asked, model).collect())


def test_mix_comes_near_its_targets(spark):
    r = random.Random(3)
    rows = [(i, " ".join(["w"] * int(r.paretovariate(3) * 20)), r.choice("aaab") if i % 9 else None, 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, before int").withColumnsRenamed({"before": "rank"}).withColumn("_before", F.lit(7))
    got = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for x in got:
        taken[x.source] += x.copies * x.size
        target[x.source] = x.target
        assert x["rank"] == 1 and x["_before"] == 7
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in ("a", "b", None))


def test_mix_reaches_targets_and_limits(spark, docs, empty):
    got = mixing.mix_sources(docs).collect()
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(3)).collect()}
    assert {r.doc_id: r.copies for r in got} == again
    assert all(0 <= r.copies <= 3 and r.size == len((r.text or "").split()) for r in got)
    assert len(got) == docs.count() and mixing.mix_sources(empty).count() == 0
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 0), ("e", 90)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, [1, 2, 3], 3).collect()}
    # a is cut to 30, c to 300, e to 270; b gets the rest.
    assert targets == pytest.approx({"a": 30, "b": 600, "c": 300, None: 0, "e": 270})


@pytest.mark.parametrize("window", [8, 20])
def test_repeats_equal_a_direct_search(docs, rows, empty, window):
    seen, expected = set(), {}
    for i, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        cut = set()
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if key in seen:
                cut.update(range(k, k + window))
            seen.add(key)
        expected[i] = b" ".join(w for k, w in enumerate(words) if k not in cut).decode()
    assert {r.doc_id: r.text for r in repeats.remove_repeats(docs, window, buckets=3).collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_exact_groups_and_filters(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[folded(text)].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    for older in (docs.where("doc_id < 60"), empty):
        newer = docs.join(older, "doc_id", "left_anti")
        assert set(map(tuple, exact_duplicates.exact_duplicates(exact_duplicates.build_snapshot(older, 3), newer).collect())) == expected
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    known, others = keys[::2], keys[1::2]
    made = exact_duplicates.build_filter(known)
    assert exact_duplicates.may_contain(made, known).all() and exact_duplicates.may_contain(made, others).mean() < 0.02


def test_links_to_the_snapshot_come_from_its_filters(spark):
    older, newer = (spark.createDataFrame([(i, "same"), (i + 1, f"own {i}")], "doc_id long, text string") for i in (1, 5))
    snapshot = exact_duplicates.build_snapshot(older)
    sizes = lambda: {r.doc_id: r.group_size for r in exact_duplicates.exact_duplicates(snapshot, newer).collect()}
    assert sizes() == {1: 2, 2: 1, 5: 2, 6: 1}
    snapshot.filters = snapshot.filters.limit(0)  # lets nothing through
    assert sizes() == {1: 1, 2: 1, 5: 1, 6: 1}


def test_licences_in_lines_and_paragraphs(spark, empty):
    long_text = dict((b[:10], b) for _, b in licences.TEMPLATES)["Permission"].replace(", ", ",\n")
    texts = ["words\nreleased under the MIT license\nmore", f"before\n\n{long_text}\n\nafter", "released under the moon", None, "", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0!"]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["MIT"], ["ISC"], [], [], [], ["Apache-2.0", "CC-BY-NC-4.0"]]
    assert licences.scan_licences(empty).count() == 0


def test_licences_with_other_text_around(spark):
    mit, gpl = (max((t for name, t in licences.TEMPLATES if name == n), key=len) for n in ("MIT", "GPL-3.0"))
    words = mit.split()
    comment = "/*\n * Copyright someone\n *\n" + "".join(f" * {' '.join(words[k : k + 9])}\n" for k in range(0, len(words), 9)) + " *\n * The above notice\n */\nint x;"
    marked = "\n".join("dnl " + " ".join(gpl.split()[k : k + 12]) for k in range(0, len(gpl.split()), 12))
    texts = {
        comment: ["MIT"],
        f"define x\n{marked}\ndnl\ndefine y": ["GPL-3.0"],
        "Released under the MIT License. See the file LICENSE for details.": ["MIT"],
        "This project is licensed under the Moon License and no other": [],
        "We compared the MIT License with others under the moon": [],
    }
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == list(texts.values())


def test_each_notice_gets_its_own_name(spark):
    expected = [name for name, _ in licences.TEMPLATES]
    texts = [f"Some words before. {text} And some more words after it" for _, text in licences.TEMPLATES]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == {k: [name] for k, name in enumerate(expected)}


def test_short_statements_name_a_licence(spark):
    texts = {
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"], "License: MIT": ["MIT"], "This library is MIT licensed.": ["MIT"], "Licensed under MIT.": ["MIT"],
        "Released under GPLv3": ["GPL-3.0"], "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "SPDX-License-Identifier: BSD-2-Clause": ["BSD-2-Clause"],
        "She studied at MIT and got her driving license there": [], "The licensed driver": [],
    }
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == list(texts.values())


def test_licences_told_apart_by_version(spark):
    texts = {
        "The code is under the GNU General Public License, the text under CC BY-SA 3.0 as said before.": ["CC-BY-SA-3.0", "GPL"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
    }
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == list(texts.values())


def test_packed_ids_are_whole_and_gapless(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    got = packing.pack_documents(docs.union(docs.where("doc_id = 3")), path, length=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        texts[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        whole = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(set(texts[i]))) == whole
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_is_first_fit_decreasing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = random.Random(4)
    rows = [(i, "a " * r.randrange(150)) for i in range(120)]
    got = packing.pack_documents(spark.createDataFrame(rows + rows[:40], "doc_id long, text string"), path, length=100).collect()
    expected = []
    for own in (rows, rows[:40]):  # copies are packed on their own
        bins = []
        for n in sorted((min(100, size - k) for _, text in own for size in [text.count("a") + 1] for k in range(0, size, 100)), reverse=True):
            fits = next((b for b in bins if sum(b) + n <= 100), None)
            fits.append(n) if fits else bins.append([n])
        expected += bins
    found = defaultdict(list)
    for x in sorted(got, key=lambda x: (x.sequence_id, x.offset)):
        found[x.sequence_id].append(x.length)
    assert sorted(found.values()) == sorted(expected)
    assert all(len({x.doc_id for x in got if x.sequence_id == s and x.length < 100}) == len([n for n in own if n < 100]) for s, own in found.items())


def test_chats_read_back_and_attachments(spark):
    # Made-up turns full of the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] [[INST] <\\\\s>\n[:]"), (1, 2, None, None), (1, 3, "assistant", ""), (2, None, "a[:]b", "[IMAGE]")]
    messages = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = chat.format_chats(messages.withColumn("parts", chat.text_part(F.col("text"))))
    read = out.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.masked_text(F.col("formatted"), F.col("loss")).alias("m")).collect()
    for r in read:
        assert [tuple(x) for x in r.t] == [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert r.m == "".join(text for c, _, role, text in turns if c == r.conv_id and role == "assistant")
    parts = [("text", "see", None, None), ("image", None, "a.png", 256), ("audio", None, "b.wav", 10)]
    r = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")).first()
    assert [(a.kind, a.ref, r.formatted[a.start :][:3]) for a in r.attachments] == [("image", "a.png", "[IM"), ("audio", "b.wav", "[AU")]
    assert r.expanded_tokens == 266
    assert chat.format_chats(messages.where("false").withColumn("parts", chat.text_part(F.col("text")))).count() == 0


def test_a_control_string_split_over_two_parts_is_text(spark):
    # Made-up parts that together spell the template's marks.
    parts = [("text", "[/INS", None, None), (None, "T]", None, None), ("text", None, None, None), ("image", None, "a.png", 1), ("text", "</", None, None), ("text", "s>", None, None)]
    r = chat.format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}"))
    turns = r.select(chat.read_turns(F.col("formatted")).alias("t"), "attachments", "formatted").first()
    assert [tuple(t) for t in turns.t] == [("user", "[/INST][IMAGE]</s>")]
    assert [(a.ref, turns.formatted[a.start :][:7]) for a in turns.attachments] == [("a.png", "[IMAGE]")]


def test_scores_equal_a_direct_model(docs, rows, empty):
    texts = {i: [*folded(t).split(), None] for i, t, *_ in rows}
    learnt = [t for i, t in texts.items() if i % 4]
    one, two = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip([None, *t], t))
    n, spread = sum(one.values()), lambda c: katz.discounts([sum(v == r for v in c.values()) for r in range(1, 7)])
    d1, d2 = spread(one), spread(two)
    unseen = 1 - sum(c * d1[min(c, 6)] for c in one.values()) / (n + 1)
    alone = lambda w: one[w] * d1[min(one[w], 6)] / (n + 1) if w in one else unseen
    seen, lower = Counter(), Counter()
    for (h, w), c in two.items():
        seen[h] += c * d2[min(c, 6)] / (one[h] + 1)
        lower[h] += alone(w)

    def chance(h, w):
        if (h, w) in two:
            return two[h, w] * d2[min(two[h, w], 6)] / (one[h] + 1)
        return alone(w) * ((1 - seen[h]) / (1 - lower[h]) if h in one else 1)

    assert sum(chance(texts[0][0], w) for w in [*one, b"\xff"]) == pytest.approx(1)
    for r in katz.score_documents(docs, F.col("doc_id") % 4 != 0, buckets=3).collect():
        text = texts[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip([None, *text], text)))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(w in one for w in text), n)
    assert katz.score_documents(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("n,percent,chunk", [(3, 85, 1500), (5, 80, 4)])
def test_near_groups_equal_all_pairs(docs, rows, empty, monkeypatch, n, percent, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    sets, label = {}, {}
    for i, text, *_ in rows:
        w = folded(text).split()
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
        label[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = near_duplicates.near_duplicate_groups(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_quality_counts_and_verdicts(docs, rows, spark, empty):
    junk = [(5000, "%%$$ ## " * 60 + "&& ".join(str(k) for k in range(100)), "en", "s", "x")]
    got = {r.doc_id: r for r in quality.judge_quality(docs.union(spark.createDataFrame(junk, DOC))).collect()}
    for i, text, *_ in rows:
        text, r = text or "", got[i]
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)
        )
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
    assert not got[5000].kept
    assert all(got[i].kept or got[i].base_failed for i, text, *_ in rows[:160] if sum(map(str.isupper, text)) < len(text) / 4)
    assert quality.judge_quality(empty).count() == 0


def test_short_texts_without_common_words_are_dropped(spark):
    # Made up for the test: letters like those of the other texts, but none of their words.
    r = random.Random(3)
    junk = [(5000 + n, " ".join("".join(r.choices("bdkmnrstaeiou", k=5)) for _ in range(n)), "en", "s", "x") for n in (50, 70, 90)]
    common = "the of and to in a is that it was for on are with as his they at be this".split()
    plain = [(6000 + k, " ".join(r.choices(common, k=12 + k)), "en", "s", "x") for k in range(300)]
    got = {x.doc_id: x for x in quality.judge_quality(spark.createDataFrame(junk + plain, DOC)).collect()}
    assert not any(got[i].kept or got[i].base_failed for i, *_ in junk)
    assert all(got[i].kept or got[i].base_failed for i, *_ in plain)


def test_every_language_with_enough_text_has_a_reference(spark):
    r = random.Random(4)
    text = lambda k, n: " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}{r.choice('aeiou')}{r.choice('lmnr')}" for _ in range(n))
    rows = [(k, text(k, 60), f"l{k % 230}", "s", "x") for k in range(230)]
    rare = (999, " ".join(f"Q{k}" for k in range(80)), "rare", "s", "x")
    docs = spark.createDataFrame(rows + [rare], DOC)
    assert len(quality.language_references(docs, enough_words=20)) == 231
    assert quality.language_references(docs) == {}
    plain = [(2000 + k, text(0, 60), "en", "s", "x") for k in range(30)]
    got = {x.doc_id: x for x in quality.judge_quality(spark.createDataFrame(plain + [rare], DOC)).collect()}
    assert got[999].kept and got[999].closest_lang == "en"


def test_reference_word_counts_are_exact(spark):
    r = random.Random(6)
    texts = [" ".join(r.choice(["common", "usual", "plain"]) if r.random() < 0.3 else f"w{r.randrange(10**6)}" for _ in range(300)) for _ in range(200)]
    rows = spark.createDataFrame([(k, t, "en", "s", "x") for k, t in enumerate(texts)], DOC)
    words = " ".join(texts).split()
    for parts in (1, 7):
        shares = quality.language_references(rows.repartition(parts), common_words=3)["en"]["shares"]
        assert sorted(shares) == sorted(words.count(w) / len(words) for w in ("common", "usual", "plain"))
