import os

from huddle.llm import quality
from huddle.llm.quality import quality_report, quality_scores


def test_held_out_accuracy(spark):
    """Train on half of the labelled documents; judge the other half."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    got = {r.doc_id: r.kept for r in quality_scores(docs, labels.where("doc_id % 2 = 0")).collect()}
    held = [(r.quality == 1 and r.toxic == 0, got[r.doc_id]) for r in labels.where("doc_id % 2 = 1").collect()]
    clean = [kept for good, kept in held if good]
    bad = [kept for good, kept in held if not good]
    assert sum(clean) / len(clean) > 0.93 and 1 - sum(bad) / len(bad) > 0.6


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, 0.5), (None, "", "en", 1.0), (2, "word " * 9000, "en", 1.0)] * 2,
                                 "doc_id long, text string, lang string, p_good double")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = quality_scores(docs, labels)
    assert got.columns == ["doc_id", "text_score", "meta_score", "p_good", "kept", "text", "lang"]
    assert [(r.p_good, r.kept) for r in got.collect()] == [(0.5, True)] * 6
    assert quality_scores(docs.limit(0), labels.limit(0)).count() == 0


def test_views_teach_each_text_once(spark, monkeypatch):
    # Made-up texts: many copies of one good text, and a few other ones without a label.
    texts = [("tidy calm prose", "BUY CHEAP NOW !!!")[i % 2] + f" w{i}" for i in range(80)]
    texts += ["tidy calm prose"] * 200 + [f"tidy calm prose x{i}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int")
    taught, examples = [], quality.examples

    def noted(docs, labels):
        taught.append([texts[r.doc_id] for r in labels.collect()])
        return examples(docs, labels)

    monkeypatch.setattr(quality, "examples", noted)
    quality.trained_views(docs, labels, rounds=1)
    assert len(taught) == 3 and all(len(found) == len(set(found)) > 10 for found in taught[1:])
