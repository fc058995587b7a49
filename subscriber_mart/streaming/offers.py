"""Offer drop ingest: each arriving drop file is consumed exactly once.

The file stream's checkpoint records which files were taken. Each micro-batch holds one
file by default; its lines are first staged (ranked offers), then archived, and only then may
the file be retired from the inbox. ``foreachBatch`` runs at least once, so both writes replace whole
partitions keyed by the drop file: a batch replayed after a failure rewrites the same rows
instead of adding a second copy.

A file stream knows files by their path, so it would skip the second of two drops under one name.
``take_delivery`` is for such drops: it knows a file by what it holds.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from subscriber_mart.functions.files import parse_drop_name
from subscriber_mart.operators.offers import stage_offers
from subscriber_mart.sources import storage
from subscriber_mart.sources.feeds import read_named

STAGED_COLUMNS = ("drop_file", "drop_day", "subscriber_id", "offer_id", "score", "offer_rank")

# What a file stream tells of each arriving file; its content is not read there.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def rank_drop(lines: DataFrame) -> DataFrame:
    """Ranked offers of drop files: best score per file, subscriber and offer, ranked per file
    and subscriber; ``drop_day`` is the date in the file name."""
    ranked = stage_offers(lines, by=["drop_file"])
    _, day, _ = parse_drop_name(F.col("drop_file"))
    return ranked.select(
        "drop_file", day.alias("drop_day"), "subscriber_id", "offer_id", F.col("best_score").alias("score"), "offer_rank"
    )


class DropBatchWriter:
    """``foreachBatch`` handler: stage a batch's drop files, then archive their lines.

    With ``log_root`` each batch that finished records its files there, under its batch id.
    """

    def __init__(self, staged_root: str, archive_root: str, log_root: str | None = None):
        self.staged_root = staged_root
        self.archive_root = archive_root
        self.log_root = log_root

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        """Writes the batch's ranked offers, replacing those files' earlier staging."""
        (
            rank_drop(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("drop_file").parquet(self.staged_root)
        )

    def archive(self, batch: DataFrame, batch_id: int) -> None:
        """Keeps a dated copy of the batch's lines, one folder per drop file."""
        _, day, _ = parse_drop_name(F.col("drop_file"))
        (
            batch.withColumn("archive_day", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("archive_day", "drop_file").parquet(self.archive_root)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.stage(batch, batch_id)
            self.archive(batch, batch_id)
            if self.log_root:
                files = batch.groupBy("drop_file").agg(F.count(F.lit(1)).alias("lines"))
                files.write.mode("overwrite").parquet(posixpath.join(self.log_root, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()


def consume_drops(
    spark: SparkSession, inbox: str, schema: T.StructType, staged_root: str, archive_root: str, checkpoint: str,
    writer: DropBatchWriter | None = None, retire_to: str | None = None, files_per_batch: int = 1,
) -> StreamingQuery:
    """Starts the drop ingest over the CSV files arriving in ``inbox`` (``files_per_batch`` files
    per micro-batch, one by default), and
    returns the running query (``trigger(availableNow=True)``: it stops once every file seen
    at start has been consumed).

    With ``retire_to`` consumed files are moved there by the file source once their batch has
    committed, that is after staging and archiving (the last batch's when the next one starts); otherwise they stay in place and the
    checkpoint alone keeps them from being consumed again.
    """
    writer = writer or DropBatchWriter(staged_root, archive_root)
    # The stream only names the files; each batch reads its own, with columns matched by header name.
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
    if retire_to:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", retire_to)

    def take(files: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in files.select("path").collect()]
        if paths:
            writer(read_named(files.sparkSession, paths, schema)[0], batch_id)

    return (
        reader.load(inbox).select("path").writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def take_delivery(spark: SparkSession, path: str, schema: T.StructType, roots: dict[str, str]) -> bool:
    """Takes the drop file that now lies at ``path``, unless an earlier delivery held the same lines.

    A new file is staged below ``roots["staged"]``, then archived with its day below ``roots["archive"]``,
    and entered in the ledger at ``roots["ledger"]`` last. Every write replaces what an unfinished attempt
    left, so a restart neither loses nor repeats anything. The ledger retires files: one entered there
    is never taken again, and the next delivery may overwrite it. Returns whether the file was new.
    """
    sums = spark.read.text(path).selectExpr("count(*) as lines", "coalesce(sum(cast(xxhash64(value) as decimal(38,0))), 0) as hash").first()
    content = f"{sums.lines}-{sums.hash}"
    entry = storage.partition_path(roots["ledger"], "content", content)
    new = not storage.is_written(spark, posixpath.join(entry, "taken=true"))
    if new:
        lines, (_, day, _) = read_named(spark, path, schema)[0], parse_drop_name(F.col("drop_file"))
        rank_drop(lines).write.mode("overwrite").parquet(storage.partition_path(roots["staged"], "content", content))
        lines.withColumn("archive_day", day).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("archive_day").parquet(
            storage.partition_path(roots["archive"], "content", content))
    delivered = spark.range(0, 1, 1, 1).select(F.lit(posixpath.basename(path)).alias("file_name"), F.lit(sums.lines).alias("lines"))
    delivered.write.mode("overwrite" if new else "append").parquet(posixpath.join(entry, f"taken={str(new).lower()}"))
    return new


def staged_offers(spark: SparkSession, staged_root: str) -> DataFrame:
    """The staged offers of every consumed drop file."""
    schema = T.StructType(
        [
            T.StructField("drop_day", T.DateType()),
            T.StructField("subscriber_id", T.LongType()),
            T.StructField("offer_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("offer_rank", T.IntegerType()),
            T.StructField("drop_file", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(staged_root).select(*STAGED_COLUMNS)


def archived_files(spark: SparkSession, archive_root: str) -> DataFrame:
    """``(drop_file, archive_day, lines)`` of every archived drop file."""
    return spark.read.parquet(archive_root).groupBy("drop_file", "archive_day").agg(F.count(F.lit(1)).alias("lines"))


def ingest_paths(run_root: str) -> dict[str, str]:
    """Standard folders of one ingest below ``run_root``."""
    return {k: posixpath.join(run_root, k) for k in ("staged", "archive", "checkpoint", "retired")}
