import random
import re

import numpy as np

from huddle.llm.near_duplicates import near_duplicate_groups, near_duplicate_report, superminhash

SCHEMA = "doc_id long, text string, set_key string"


def expected(rows, size, percent):
    """Compare every pair of sets that share a shingle; then follow the links."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    holders, parent = {}, {d: d for d in sets}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in {b for x in sets[a] for b in holders[x] if b > a}:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted((d, len(s), root(d), root(d) == d) for d, s in sets.items())


def test_matches_brute_force_on_chains_and_odd_rows(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE  two"), (6, "two one"), (7, "été"), (8, "ÉTÉ")]
    for group in range(4):  # each text differs a little from the one before, the last a lot from the first
        text = pick.choices(words, k=80)
        for step in range(15):
            rows.append((100 * group + 10 + step, " ".join(text)))
            text[pick.randrange(80)] = pick.choice(words)
    rows += [(1000 + i, "the same text for many documents") for i in range(50)]
    for size, percent in ((3, 85), (5, 80)):
        got = near_duplicate_groups(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), size, percent)
        assert sorted(map(tuple, got.collect())) == expected(rows, size, percent)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, None), (3, "a b c d"), (3, "a b c d"), (2, "a b c d")]
    got = near_duplicate_groups(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), 3, 85).collect()
    assert sorted(map(tuple, got), key=repr) == [(2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False), (None, 0, None, True), (None, 2, None, True)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for many, shared in ((400, 300), (40, 30), (4, 3)):
        agree = []
        for _ in range(60):
            pool = rng.integers(0, 2**63, 2 * many - shared).astype(np.uint64)
            both = np.concatenate([pool[:many], pool[many - shared:]])
            one, other = superminhash(both, np.repeat([0, 1], many), 2, 160)
            agree.append((one == other).mean())
        assert abs(np.mean(agree) - shared / (2 * many - shared)) < 0.02


def test_report_over_whole_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(map(tuple, near_duplicate_report(spark, sf001).collect()))
    assert got == expected(rows, 3, 85) and sum(not r[3] for r in got) > 0
