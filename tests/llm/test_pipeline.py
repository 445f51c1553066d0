"""All stages of the corpus pipeline on a few documents that the test makes up."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, size int, copies int"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(9)
    words = {"en": ["the", "house", "with", "green", "water", "under", "light"], "de": ["das", "haus", "mit", "grün", "wasser", "unter", "licht"]}
    text = lambda lang: " ".join(r.choice(words[lang]) + r.choice(["", "s", "en"]) for _ in range(60))
    made = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    made += [(100, made[5][1].upper(), None, "s0"), (101, made[7][1] + " more", "en", "s1"), (102, None, None, None), (103, "12 34", "en", "s1")]
    return [(*x, len(x[1] or ""), "own", 7, 8) for x in [*made, made[9], made[9]]]


def test_stages_keep_one_of_each_text(spark, rows):
    docs, kept = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "pipeline-test")
        found = docs.collect()
        kept[name] = Counter(x.doc_id for x in found)
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
            assert all((x.score, x.size, x.copies) == ("own", 7, 8) for x in found)
    assert {102, 103} & set(kept["language"]) == set() and kept["language"][9] == 3
    # Of the copies 5 and 100 the newer stays, of the similar texts 7 and 101 the older; document 9 was given three times.
    assert kept["exact duplicates"] == Counter([*range(5), *range(6, 60), 100, 101])
    assert kept["near duplicates"] == Counter([*range(5), *range(6, 60), 100])
    assert max(kept["source mix"].values()) <= 3 and set(kept["packing"]) == set(kept["source mix"])
    places = defaultdict(list)
    for x in found:
        places[x.sequence_id].append(x.doc_id)
    assert all(len(set(ids)) == len(ids) for ids in places.values())  # no copies side by side


def test_documents_without_any_label_stay(spark, rows):
    docs = spark.createDataFrame([(*x[:2], None, *x[3:]) for x in rows], COLUMNS)
    assert corpus_pipeline.known_language(spark, docs, "").count() == len(rows)
