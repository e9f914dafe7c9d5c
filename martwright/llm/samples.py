"""Bounded samples of labelled texts, for models that are trained in one process."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a third of them, chosen by a checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict | int, max_chars: int = 20_000) -> pa.Table:
    """``text``, ``label``, ``doc_id`` and ``cut`` of a bounded, repeatable sample of labelled documents.

    ``labels`` holds ``doc_id`` and ``label``. Of each label at most ``most`` rows
    (a number, or one for each label) are taken in the order of their ids'
    hashes. A text longer than ``max_chars`` gives a window of that many characters, at a place that
    follows from its id, and is marked ``cut``. The sampled
    ids are few by that bound, so they are sent to the tasks that read the texts.
    """
    rows = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull())
    if isinstance(most, dict):
        picked = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in most.items()]
        chosen = picked[0]
        for more in picked[1:]:
            chosen = chosen.unionByName(more)
    else:
        # Lowest hashes of each label: first within small groups of ids, so that no label is sorted by one task.
        rows = rows.withColumn("_hash", F.xxhash64("doc_id"))
        first = Window.partitionBy("label", F.pmod("_hash", F.lit(256))).orderBy("_hash", "doc_id")
        last = Window.partitionBy("label").orderBy("_hash", "doc_id")
        few = rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most)
        chosen = few.withColumn("_n", F.row_number().over(last)).where(F.col("_n") <= most).select("doc_id", "label")
    over = F.length("text") - max_chars
    start = F.when(over > 0, F.pmod(F.xxhash64("doc_id"), over.cast("bigint") + 1)).otherwise(0).cast("int") + 1
    texts = docs.select("doc_id", F.substring(F.col("text"), start, max_chars).alias("text"), (over > 0).alias("cut"))
    found = texts.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return found.select("text", "label", "doc_id", "cut").toArrow().sort_by("doc_id")
