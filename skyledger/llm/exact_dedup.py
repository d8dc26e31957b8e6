"""Exact duplicates by full content, safe for texts with very many copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Find documents with equal text and choose the one that stays.

    Texts are equal when they are identical after each run of white space becomes one space.
    Copies are combined in three steps, each grouping by the whole content and not only its
    digest: within a task (Spark's partial aggregation), within one of ``salts`` parts of a
    digest, and over the parts. However many copies a text has, the last step sees at most
    ``salts`` rows for it, and no step gathers the copies of a text in one task.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept``, ``text_sha256`` and ``document`` (the whole input row).

    A null text counts as empty, and empty texts are copies of each other. Rows that repeat
    both id and text count as copies, of which one is kept. A null id is kept only if no copy
    has an id. An empty table gives an empty result. Input columns may have any names, as
    they stay inside ``document``. Two contents with one SHA-256 digest would stop the job.
    """
    rows = docs.select(
        "doc_id",
        F.struct("*").alias("document"),
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    ).withColumn("text_sha256", F.sha2("content", 256))

    parts = rows.groupBy("text_sha256", "salt", "content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    same_digest = Window.partitionBy("text_sha256").orderBy("content")
    same_content = Window.partitionBy("text_sha256", "content")
    groups = parts.select(
        "text_sha256",
        "salt",
        F.min("first_id").over(same_content).alias("keep_id"),
        F.sum("copies").over(same_content).alias("group_size"),
        F.dense_rank().over(same_digest).alias("content_number"),
    ).withColumn(
        "group_size",
        F.when(F.col("content_number") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("bigint")),
    )

    # The id decides the salt, so repeats of a row are already together here.
    repeats = Window.partitionBy("text_sha256", "salt", "doc_id").orderBy("doc_id")
    return (
        rows.drop("content")
        .join(groups, ["text_sha256", "salt"])
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "document")
    )
