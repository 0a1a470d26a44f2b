"""Prepares a corpus for training in five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import stored, table
from huddle.llm.decontamination import contamination
from huddle.llm.line_dedup import deduplicated
from huddle.llm.near_duplicates import near_duplicate_groups
from huddle.llm.packing import packed_pieces, with_offsets
from huddle.llm.quality import quality_scores
from huddle.llm.tokens import tokenised, tokenizer_path


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row in place of its id, which may repeat or be missing.

    Keys sort like the ids, missing ones last, and hold the id and the row's place
    in its file. Documents that don't come straight from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "documents")
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", *place))


def with_ids(docs: DataFrame) -> DataFrame:
    """Keyed documents with their own ids again."""
    return docs.withColumn("doc_id", F.col("doc_id.doc_id"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality_scores(docs, table(spark, sf_dir, "labels")).where("kept").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, with each line that many of them repeat only in the first one that holds it.

    A document that this leaves without any text is left out: all it said stands in others.
    """
    cleaned = deduplicated(spark, keyed(docs), keep_first=True).where(~((F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")))
    return with_ids(cleaned).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = keyed(docs)
    dropped = near_duplicate_groups(rows).where("NOT kept").select("doc_id")
    return with_ids(rows.join(dropped, "doc_id", "left_anti")).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = keyed(docs)
    dropped = contamination(rows, table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return with_ids(rows.join(dropped, "doc_id", "left_anti")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents, with their token ids and places in training sequences."""
    return with_offsets(packed_pieces(tokenised(docs, tokenizer_path())))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
