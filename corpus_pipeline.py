"""From raw documents to token files, in stages that each work on what the last one kept.

Each stage takes ``(spark, docs, data_dir)``; ``docs`` has the columns of the
documents table. All stages but the last return those columns again. Rows with one
``doc_id`` stay or go together, and so do those without: they stay if one of them does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import find_benchmark_items
from martwright.llm.jaccard_join import jaccard_components
from martwright.llm.mixing import mixed_documents
from martwright.llm.samples import held_out
from martwright.llm.token_files import digest, read_token_files, write_token_files
from martwright.llm.toxicity import score_toxicity, toxicity_model
from martwright.session import fresh_dir


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, a table of few bytes a row."""
    kept = ids.select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under 0.7."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scores = score_toxicity(docs, toxicity_model(docs, labels))
    return _keep(docs, scores.where("score < 0.7"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share five-word sequences to 80 % or more, keep the one with the smallest id."""
    classes = jaccard_components(docs, fresh_dir(spark, "pipeline-jaccard"), words=5, percent=80)
    return _keep(docs, classes.where("doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _keep(docs, find_benchmark_items(docs, benchmark).where(F.size("spans") == 0))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return where each document's ids start, their number and checksum."""
    path = fresh_dir(spark, "pipeline-token-ids")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return digest(read_token_files(spark, path))


STAGES = [("toxicity", drop_toxic), ("near duplicates", keep_one_of_each_class), ("decontamination", drop_contaminated),
          ("mixing", mix), ("token files", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again as the next one's input."""
    work = fresh_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
