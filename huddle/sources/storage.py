"""Storage layout of a refresh root, and file-system helpers.

A root holds the four active datasets and the archive::

    raw/games/       landed scoreboard documents
    raw/plays/       landed game summary documents
    curated/games/   Parquet, partitioned by dt
    curated/plays/   Parquet, partitioned by dt, then game_id
    archive/<stamp>/ a snapshot of the four datasets above, same relative paths

Landed documents lie in JSON-lines files, one line per document with its whole
``path`` and unchanged ``body``, in a folder ``ingest_stamp=<stamp>`` for each
landing stamp. Files that a feed client drops beside those folders hold one
document each and are read alike; ``compact_raw_files`` moves them into the folders.

All paths go through the Hadoop FileSystem API, so a root may be any
Hadoop-compatible location (HDFS, object stores, local files).
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.parse import path_stamp_text

RAW_GAMES = "raw/games"
RAW_PLAYS = "raw/plays"
CURATED_GAMES = "curated/games"
CURATED_PLAYS = "curated/plays"
DATASETS: tuple[str, ...] = (RAW_GAMES, RAW_PLAYS, CURATED_GAMES, CURATED_PLAYS)
ARCHIVE = "archive"
# Marks an archive whose every copy was verified.
COMPLETE_MARKER = "_ARCHIVE_COMPLETE"
# For writes into many partition folders. On plain folders Hadoop keeps a checksum file beside each file and starts
# processes to set the permissions of both, which takes longer than writing a small file. Other storage ignores this.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
# Characters that Spark escapes in the names of partition folders.
ESCAPED = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote (a dataset it moves or replaces)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; the target must not exist."""
    fs, old = _fs_path(spark, source)
    _, new = _fs_path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file; looks no further than the first."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    top, files = fs.getFileStatus(p).getPath().toString(), fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        names = file[len(top):].strip("/").split("/")
        hidden = any(name.startswith(".") or (name.startswith("_") and "=" not in name) for name in names)
        if not hidden and not file.endswith("$folder$"):
            return True
    return False


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files below a folder, as (path, length), listed by the executors.

    Hidden files ('_SUCCESS', '.crc') are skipped by the reader, and folder
    markers (names ending in '/' or '$folder$') are left out.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], "path string, length bigint")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return files.where(~F.col("path").endswith("/") & ~F.col("path").endswith("$folder$"))


def count_data_files(spark: SparkSession, path: str) -> int:
    return data_files(spark, path).count()


def mounted(spark: SparkSession, path: str) -> bool:
    """True for a folder that every machine sees as a plain folder, not through a client of its storage."""
    fs, _ = _fs_path(spark, path)
    return fs.getUri().getScheme() == "file"


def _copier(source: str, target: str):
    """A function that copies the listed files below ``source``, with their checksum files, to the same places below ``target``."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                folder, name = os.path.split(path[path.index(source):])
                to = target + folder[len(source):]
                os.makedirs(to, exist_ok=True)
                for file in (f".{name}.crc", name):
                    if os.path.exists(f"{folder}/{file}"):
                        # A task that is stopped or runs twice never leaves half a file under the real name.
                        part = f"{to}/.{uuid.uuid4().hex}"
                        shutil.copyfile(f"{folder}/{file}", part)
                        os.replace(part, f"{to}/{file}")
            yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})

    return copy


def copy_files(spark: SparkSession, source: str, target: str) -> int:
    """Copy the data files of a mounted folder to a new one as they are, and count them."""
    places = [_fs_path(spark, path)[1].toUri().getPath() for path in (source, target)]
    files = data_files(spark, source).select("path").repartition(spark.sparkContext.defaultParallelism * 4)
    return files.mapInArrow(_copier(*places), "files bigint").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def _folder_writer(target: str, partitions: tuple[str, ...]):
    """A function that writes a task's rows, sorted by their partitions, to one file in each partition folder."""
    escaped = re.compile(ESCAPED)

    def folder(values: tuple) -> str:
        # Named as Spark names it, which takes an empty text for NULL.
        names = [escaped.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in values]
        return "/".join([target, *(f"{column}={name}" for column, name in zip(partitions, names))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that is stopped never leaves half a file under a real name, and one that runs twice replaces its own files.
        part, name = f"{target}/.{uuid.uuid4().hex}", f"part-{TaskContext.get().partitionId():05d}.parquet"
        at, file, files = None, None, 0

        def finish() -> None:
            if file:
                file.close()
                os.makedirs(folder(at), exist_ok=True)
                os.replace(part, f"{folder(at)}/{name}")

        for batch in batches:
            rows, start = batch.select([c for c in batch.schema.names if c not in partitions]), 0
            for values, run in groupby(zip(*([v or None for v in batch.column(c).to_pylist()] for c in partitions))):
                if values != at:
                    finish()
                    at, files = values, files + 1
                    file = pq.ParquetWriter(part, rows.schema)
                size = sum(1 for _ in run)
                file.write_batch(rows.slice(start, size))
                start += size
        finish()
        yield pa.record_batch({"files": pa.array([files], pa.int64())})

    return write


def write_folders(rows: DataFrame, path: str, partitions: tuple[str, ...]) -> None:
    """Replace a mounted Parquet dataset that has very many small partition folders.

    Spark's own writer starts two processes for each folder there, which takes far
    longer than writing its rows. Tasks write the same layout beside the dataset's
    place; its top folders move there once all rows are written.
    """
    spark = rows.sparkSession
    rows.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)
    beside = join(path, f"_{uuid.uuid4().hex}")
    fs, folder = _fs_path(spark, beside)
    fs.mkdirs(folder)
    # NULL and the empty text share a folder, so they have to lie side by side.
    texts = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partitions}
    spread = rows.withColumns(texts).hint("rebalance", *partitions).sortWithinPartitions(*partitions)
    spread.mapInArrow(_folder_writer(folder.toUri().getPath(), partitions), "files bigint").agg(F.sum("files")).collect()
    for top in fs.listStatus(folder):
        if "=" in top.getPath().getName():
            move(spark, top.getPath().toString(), join(path, top.getPath().getName()))
    fs.delete(folder, True)


def land_documents(docs: DataFrame, root: str, dataset: str, replaced: str = "static") -> None:
    """Write (path, body) rows as all documents of ``root/dataset``.

    With ``replaced="dynamic"`` they replace only the documents of their own stamps.
    """
    stamped = docs.select("path", "body", path_stamp_text("path").alias("ingest_stamp"))
    (
        stamped.hint("rebalance", "ingest_stamp")
        .write.mode("overwrite")
        .options(partitionOverwriteMode=replaced, **MANY_FILES)
        .partitionBy("ingest_stamp")
        .json(join(root, dataset))
    )


def add_documents(docs: DataFrame, root: str, dataset: str, stamps: list[str]) -> None:
    """Land (path, body) rows of these stamps; of the documents there, only equal paths are replaced."""
    spark = docs.sparkSession
    there = read_landed(spark, root, dataset, stamps).join(docs.select("path"), "path", "left_anti")
    # The folders of the stamps are rewritten, so what stays is stored elsewhere first.
    land_documents(docs.select("path", "body").unionByName(there.checkpoint()), root, dataset, "dynamic")


def read_landed(spark: SparkSession, root: str, dataset: str, stamps: list[str] | None = None) -> DataFrame:
    """Landed raw documents of ``root/dataset`` as (path, body), path relative to root.

    With ``stamps``, only those in the folders of these stamps, without reading the others.
    """
    docs = read_folders(spark, [join(root, dataset)], dataset, stamps)
    return docs.select("path", "body")


def read_folders(spark: SparkSession, folders: list[str], dataset: str, stamps: list[str] | None = None) -> DataFrame:
    """Documents (path, body, file) of several folders of one dataset, whichever way they are stored."""
    folders = [folder for folder in folders if exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], "path string, body string, file string")
    reader = spark.read.option("recursiveFileLookup", "true")
    file = F.col("_metadata.file_path")
    lines = reader.schema("path string, body string").json(folders)
    if stamps is not None:
        return lines.where(F.regexp_extract(file, f"/{dataset}/ingest_stamp=([^/]*)/", 1).isin(stamps)).select("path", "body", file.alias("file"))
    gathered = file.contains(f"/{dataset}/ingest_stamp=")
    dropped = reader.schema("value string").text(folders, wholetext=True).where(~gathered & ~file.endswith("$folder$"))
    # File paths are URL-encoded, but for plus signs.
    name = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    path = F.regexp_extract(name, f"^.*/({dataset}/.*)$", 1)
    return lines.where(gathered).select("path", "body", file.alias("file")).unionByName(
        dropped.select(path.alias("path"), F.col("value").alias("body"), file.alias("file"))
    )


def archived_runs(spark: SparkSession, root: str) -> list[str]:
    """Stamps of the completed archives below ``root``."""
    fs, folder = _fs_path(spark, join(root, ARCHIVE))
    if not fs.exists(folder):
        return []
    stamps = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    return [stamp for stamp in stamps if exists(spark, join(root, ARCHIVE, stamp, COMPLETE_MARKER))]
