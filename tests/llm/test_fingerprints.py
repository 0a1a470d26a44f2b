import random

import numpy as np

from huddle.llm.fingerprints import GRAM, WINDOW, fingerprint, fingerprinted, likeness, read_fingerprint


def brute_force(text, hashes):
    """The places that winnowing keeps, from the hash of each run of characters."""
    grams = [hashes[text[i:i + GRAM]] for i in range(max(1, len(text) - GRAM + 1))] if text else []
    kept = []
    for start in range(max(1, len(grams) - WINDOW + 1)) if grams else []:
        window = grams[start:start + WINDOW]
        place = start + max(i for i, value in enumerate(window) if value == min(window))
        kept += [place] if place not in kept else []
    return kept


def test_kept_places_and_match_guarantee(spark):
    pick = random.Random(11)
    texts = ["", "a", "aaaa", "short", "x" * (GRAM - 1), "y" * GRAM, "z" * 500, "é😀" * 40] + ["".join(pick.choices("ab é", k=n)) for n in (GRAM, GRAM + 1, GRAM + WINDOW - 2, GRAM + WINDOW - 1, GRAM + WINDOW, 300, 5000)]
    rows = [(i, t, "old", i) for i, t in enumerate([*texts, None, *texts])]
    got = fingerprinted(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, place long").repartition(3))
    assert got.columns == ["doc_id", "text", "place", "fingerprint"]
    found = [(r.text or "", read_fingerprint(r.fingerprint), r.fingerprint) for r in got.collect()]
    assert len({(t, f) for t, _, f in found}) == len({t for t, _, _ in found})
    # Every run of characters has one hash wherever it was kept; kept ones are the smallest of their windows.
    hashes = {}
    for text, rows, _ in found:
        for place, value in rows.tolist():
            assert hashes.setdefault(text[place:place + GRAM], value) == value
    for text, rows, _ in found:
        everything = {text[i:i + GRAM]: hashes.get(text[i:i + GRAM], 1 << 32) for i in range(max(1, len(text) - GRAM + 1))}
        places = rows[:, 0].tolist()
        assert places == sorted(set(places))
        if all(value < 1 << 32 for value in everything.values()):
            assert places == brute_force(text, everything)
        for start in range(len(text) - GRAM - WINDOW + 2):
            assert any(start <= place < start + WINDOW for place in places)


def test_shared_passage_is_found(spark):
    pick = random.Random(3)
    own = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = own(GRAM + WINDOW - 1)
    rows = [(own(pick.randrange(200)) + passage + own(200), own(pick.randrange(200)) + passage, own(300)) for _ in range(50)]
    rows += [("", "", ""), (None, None, None), ("a", "a", "b")]
    docs = spark.createDataFrame(rows, "one string, other string, apart string")
    prints = docs.select(fingerprint("one").alias("a"), fingerprint("other").alias("b"), fingerprint("apart").alias("c"))
    near = np.array([tuple(r) for r in prints.select(likeness("a", "b"), likeness("a", "c")).collect()])
    assert (near[:50, 0] > 0).all() and (near[:50, 1] == 0).all() and near[50:].tolist() == [[1, 1], [1, 1], [1, 0]]


def test_empty_table(spark):
    assert fingerprinted(spark.createDataFrame([], "doc_id long, text string")).count() == 0
