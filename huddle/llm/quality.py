"""Scores documents with two classifiers that teach each other.

One classifier sees only a document's words, the other only its metadata:
language, source, length and layout. Both start from a bounded sample of
labelled documents. In each round both score all documents without a label, and
the different texts that either is surest of join the other's training set with
the label it gave them. Held-out labelled documents then calibrate both views and weigh
them into one probability for every document, and set the probability to keep.

Good means quality 1 and not toxic. Labels with a missing part that matters are
left out. Without labels of both kinds every document scores 0.5 and is kept.
Null and empty texts are scored by their metadata. Repeated rows get equal scores.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import other_columns, stored, table
from huddle.llm.words import Words, different, split_words, string_hashes, text_runs

# Labelled documents used for training and calibration, at most.
LABELLED = 8000
ROUNDS = 2
# Documents that each view passes to the other per round, at most half as many as
# have true labels; good and bad ones in the proportion of the true labels.
PSEUDO_LABELS = 1000
FEATURES = 1 << 18
META = 10 + 64
# Least likelihood ratio between a word and the label; 15 occurs by chance about once in 10,000 words.
LEAST_RATIO = 15
# The threshold weighs the share of good documents it loses this many times as much as the share of bad ones it keeps.
GOOD_WEIGHT = 4

# The kind of each byte: 1 capital, 2 digit, 3 other letter or white space, 0 mark.
KINDS = np.zeros(256, np.uint8)
KINDS[65:91], KINDS[48:58], KINDS[97:123], KINDS[128:], KINDS[[32, *range(9, 14)]] = 1, 2, 3, 3, 3


def text_features(words: Words, owners: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of each text's different features in order, from (text, word) of its different words.

    The features of a word are hashes of itself and of its first letters, which inflected forms share.
    """
    both = np.stack([string_hashes(words.different), string_hashes(pc.utf8_slice_codeunits(words.different, 0, 5)) + np.uint64(1)])
    found = different((owners * FEATURES + (both % np.uint64(FEATURES)).astype(np.int64)[:, codes]).reshape(-1))
    return found // FEATURES, found % FEATURES


def different_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) of each text's different words."""
    many = len(words.different) + 1
    found = different(np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts)) * many + words.codes)
    return found // many, found % many


def meta_features(texts: pa.Array, many: np.ndarray, variety: np.ndarray, langs: list, sources: list) -> np.ndarray:
    """Shares and logarithms that describe a page's form, then language and source as hashed flags.

    `many` and `variety` count each text's words and its different ones.
    """
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = np.maximum(np.diff(ends), 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
    counted = lambda found: np.diff(np.searchsorted(np.flatnonzero(found), ends))
    upper, digits, marks = (counted(KINDS[data] == kind) for kind in (1, 2, 0))
    lines = counted(data == 10) + 1
    variety = variety / np.maximum(many, 1) ** 0.8
    out = np.zeros((len(texts), META))
    out[:, :10] = np.column_stack([np.ones(len(texts)), np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10, 5 * upper / size,
                                   10 * digits / size, 10 * marks / size, variety, 5 * many / size, np.minimum(1, 20 * marks / size)])
    for first, values in ((10, langs), (42, sources)):
        out[np.arange(len(texts)), [first + zlib.crc32((value or "").encode()) % 32 for value in values]] = 1
    return out


def features(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature) of all word features, and a row of metadata for each text."""
    words = split_words(texts, lower=True)
    owners, codes = different_words(words)
    meta = meta_features(texts, np.diff(words.starts), np.bincount(owners, minlength=len(texts)), langs.to_pylist(), sources.to_pylist())
    return *text_features(words, owners, codes), meta


def probability(score):
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fitted(score, slope, size: int, labels: np.ndarray, steps: int, rate: float, shrink: float) -> np.ndarray:
    """Weights of a logistic regression by adaptive gradient steps."""
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slopes = slope((probability(score(weights)) - labels) / len(labels)) + shrink * weights
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes**2
        weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def surprise(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9))


def telling(words: np.ndarray, labels: np.ndarray, total: int, good: float) -> np.ndarray:
    """Which features occur in good and bad documents too unevenly for chance (likelihood-ratio test)."""
    holds, share = np.bincount(words, minlength=FEATURES), good / total
    with_good = np.bincount(words, labels, FEATURES)
    without_good, lacks = good - with_good, total - holds
    ratio = 2 * (surprise(with_good, holds * share) + surprise(holds - with_good, holds * (1 - share))
                 + surprise(without_good, lacks * share) + surprise(lacks - without_good, lacks * (1 - share)))
    return ratio > LEAST_RATIO


def fitted_text(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """One weight for each word feature, and the bias last. Features that tell little weigh nothing."""
    words, owners = np.concatenate([*docs, np.zeros(0, np.int32)]), np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    chosen = telling(words, labels[owners], len(docs), labels.sum())[words]
    words, owners = words[chosen], owners[chosen]
    score = lambda w: np.bincount(owners, w[words], len(docs)) + w[-1]
    slope = lambda e: np.append(np.bincount(words, e[owners], FEATURES), e.sum())
    return fitted(score, slope, FEATURES + 1, labels, 120, 0.1, 1e-5)


def fitted_dense(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return fitted(lambda w: rows @ w, lambda e: rows.T @ e, rows.shape[1], labels, 300, 0.1, 1e-4)


def best_threshold(p_good: np.ndarray, good: np.ndarray) -> float:
    """The least costly of the values halfway between the probabilities of held-out documents."""
    found = np.unique(p_good)
    limits = np.concatenate([[0], (found[1:] + found[:-1]) / 2])
    lost = np.searchsorted(np.sort(p_good[good]), limits) / good.sum()
    caught = np.searchsorted(np.sort(p_good[~good]), limits) / (~good).sum()
    return float(limits[np.argmin(GOOD_WEIGHT * lost - caught)])


@dataclass
class Examples:
    """Bounded training data: word features, metadata and labels of the same documents."""

    words: list[np.ndarray]
    meta: np.ndarray
    labels: np.ndarray

    def part(self, chosen: np.ndarray) -> Examples:
        return Examples([w for w, c in zip(self.words, chosen) if c], self.meta[chosen], self.labels[chosen])

    def plus(self, other: Examples) -> Examples:
        return Examples(self.words + other.words, np.concatenate([self.meta, other.meta]), np.concatenate([self.labels, other.labels]))


@dataclass
class Views:
    """Weights of both views and of their combination (text, metadata, bias), and the least probability to keep."""

    text: np.ndarray
    meta: np.ndarray
    combined: np.ndarray
    threshold: float = 0.5

    def scores(self, owners: np.ndarray, words: np.ndarray, meta: np.ndarray) -> np.ndarray:
        """The text and the metadata score of each document."""
        return np.column_stack([np.bincount(owners, self.text[words], len(meta)) + self.text[-1], meta @ self.meta])

    def good(self, scores: np.ndarray) -> np.ndarray:
        return probability(scores @ self.combined[:2] + self.combined[2])


def with_views(docs: DataFrame, *more) -> DataFrame:
    """doc_id and what the views read; columns that the documents lack are null."""
    views = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    return docs.select("doc_id", "text", *views, *more)


def examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """Collect the features of the documents with a label (doc_id, label); callers bound their number."""

    def described(batches):
        for batch in text_runs(batches, 1):
            owners, words, meta = features(*batch.columns[1:4])
            split = np.split(words.astype(np.int32), np.searchsorted(owners, np.arange(1, batch.num_rows)))
            columns = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (split, meta)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(4)], ["words", "meta", "label"])

    rows = with_views(docs).join(F.broadcast(labels), "doc_id").mapInArrow(described, "words binary, meta binary, label double").collect()
    meta = np.array([np.frombuffer(r.meta) for r in rows]).reshape(-1, META)
    return Examples([np.frombuffer(r.words, np.int32) for r in rows], meta, np.array([r.label for r in rows]))


def view_scores(docs: DataFrame, views: Views) -> Column:
    """(text_score, meta_score, p_good) of each document as one column."""
    sent = docs.sparkSession.sparkContext.broadcast(views)

    def scored(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([text, lang, source], ["text", "lang", "source"])
        scores = np.concatenate([np.zeros((0, 2)), *(sent.value.scores(*features(*run.columns)) for run in text_runs([rows]))])
        return pa.StructArray.from_arrays([*map(pa.array, (*scores.T.copy(), sent.value.good(scores)))], ["text_score", "meta_score", "p_good"])

    views_of = [F.col(c) if c in docs.columns else F.lit(None).cast("string") for c in ("text", "lang", "source")]
    return F.arrow_udf(scored, "text_score double, meta_score double, p_good double")(*views_of)


def unlabelled_scores(docs: DataFrame, known: DataFrame, views: Views) -> DataFrame:
    """(doc_id, text_score, meta_score) of the documents without a label, each text once.

    Copies score alike; together they would take the places of other texts.
    """
    scores = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), view_scores(docs, views).alias("scores"))
    scores = scores.join(known, "doc_id", "left_anti").groupBy("text_hash")
    return scores.agg(F.min(F.struct("doc_id", "scores.text_score", "scores.meta_score")).alias("first")).select("first.*")


def trained_views(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> Views:
    """Co-train both views on labels (doc_id, quality, toxic) and all documents."""
    good = F.expr("CASE WHEN quality = 0 OR toxic = 1 THEN 0D WHEN quality = 1 AND toxic = 0 THEN 1D END")
    known = labels.select("doc_id", good.alias("label")).where("label IS NOT NULL AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    sample = examples(docs, known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    held = np.arange(len(sample.labels)) % 5 == 0
    start, check = sample.part(~held), sample.part(held)
    combined = np.array([1.0, 1.0, 0.0])
    if len(set(start.labels)) < 2:
        return Views(np.zeros(FEATURES + 1), np.zeros(META), combined)
    text, meta = start, start
    passed = min(PSEUDO_LABELS, len(start.labels) // 2)
    share = {1.0: int(passed * start.labels.mean()), 0.0: int(passed * (1 - start.labels.mean()))}
    for turn in range(rounds + 1):
        views = Views(fitted_text(text.words, text.labels), fitted_dense(meta.meta, meta.labels), combined)
        if turn == rounds:
            break
        scores = stored(unlabelled_scores(docs, known, views), "view-scores")
        sure = lambda view, label: scores.where(F.col(view) > 0 if label else F.col(view) < 0).orderBy(
            F.desc(view) if label else F.asc(view), "doc_id").limit(share[label]).select("doc_id", F.lit(label).alias("label"))
        taught = [examples(docs, sure(view, 1.0).unionByName(sure(view, 0.0)).dropDuplicates(["doc_id"])) for view in ("text_score", "meta_score")]
        meta, text = meta.plus(taught[0]), text.plus(taught[1])
    if len(set(check.labels)) == 2:
        owners = np.repeat(np.arange(len(check.words)), [len(w) for w in check.words])
        rows = np.column_stack([views.scores(owners, np.concatenate(check.words), check.meta), np.ones(len(check.words))])
        spread = np.append(rows[:, :2].std(axis=0) + 1e-9, 1)
        views.combined = np.maximum(fitted_dense(rows / spread, check.labels) / spread, [0, 0, -np.inf])
        views.threshold = best_threshold(views.good(rows[:, :2]), check.labels == 1)
    return views


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float | None = None) -> DataFrame:
    """The documents with both views' scores, `p_good` and `kept`; other columns are carried along.

    Without a threshold, the one that held-out labelled documents favour decides.
    """
    own = ("doc_id", "text_score", "meta_score", "p_good", "kept")
    views = trained_views(docs, labels)
    threshold = views.threshold if threshold is None else threshold
    rest = [F.col(f"`{c}`") for c in other_columns(docs, *own)]
    scored = docs.select("doc_id", view_scores(docs, views).alias("scores"), F.struct(F.lit(0), *rest).alias("rest"))
    return scored.select("doc_id", "scores.*", (F.col("scores.p_good") >= threshold).alias("kept"), *[f"rest.`{c}`" for c in other_columns(docs, *own)])


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The score of every document and whether it is good enough to train on."""
    docs = table(spark, source_dir, "documents")
    return quality_scores(docs, table(spark, source_dir, "labels")).select("doc_id", "text_score", "meta_score", "p_good", "kept")
