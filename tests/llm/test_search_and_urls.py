import numpy as np

from huddle.llm.url_trust import judged_pages, url_report
from huddle.llm.vector_search import nearest_products, nearest_report, quantised


def expected(rows, k=5):
    """Score every query with every vector."""
    rows = [(i, np.floor(np.array(v, float) * 256)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for q, vector in rows:
        if q % 50 == 0:
            best = sorted((-int(sum(a * b for a, b in zip(vector, v))), i) for i, v in rows if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def test_search_on_odd_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(200)] + [(300 + i, [0.5] * 6) for i in range(60)]
    rows += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("inf")]), (1050, []), (1100, [2.0, 1.0])]
    vectors = quantised(spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, score double"))
    want = expected([(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows])
    assert sorted(map(tuple, nearest_products(vectors.where("vec_id % 50 = 0"), vectors).collect())) == want
    assert nearest_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_over_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest_report(spark, sf001).collect())) == expected(rows)


def test_rules_and_links(spark):
    link = '<a href="{}">x</a>'
    pages = [(1, "https://BAD.net/x?y#z", ""), (2, "http://a.example.net/en/1", link.format("//friend.com/")), (3, "http://shady.com", link.format("http://bad.net/q")),
             (4, "http://friend.com/#top", "<a href='/own'>"), (5, "no url", None), (6, None, None), (7, "http://example.com/de/x", ""), (8, "http://x.org/fr/", ""), (8, "ftp://net", "")]
    got = [tuple(r) for r in judged_pages(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, host int")).collect()]
    assert sorted(got, key=repr) == sorted([
        (1, "bad.net", "/x", "net/", "block"), (2, "a.example.net", "/en/1", "example.net/en/", "allow"), (3, "shady.com", "", None, "block"),
        (4, "friend.com", "/", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "example.com", "/de/x", "example.com/de/", "block"),
        (8, "x.org", "/fr/", "org/fr/", "allow"), (8, "net", "", None, "allow")], key=repr)


def test_url_report_covers_all_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = url_report(spark, sf001)
    assert got.count() == pages.count() and {r.verdict for r in got.collect()} == {"allow", "block"}
