"""The operators of this package applied to the tables ``<data_dir>/<name>.parquet``.

Each function takes ``(spark, data_dir)``, runs one operator with its production
settings over the whole table and returns one row per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import token_files
from martwright.llm.decontamination import find_benchmark_items
from martwright.llm.embedding_dedup import near_duplicate_vectors
from martwright.llm.jaccard_join import jaccard_components
from martwright.llm.language import identify_language, language_model
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.mixing import mix_sources
from martwright.llm.piece_encoding import decode_pieces, encode_pieces, read_model
from martwright.llm.samples import held_out
from martwright.llm.token_counts import count_tokens, read_vocabulary
from martwright.llm.toxicity import score_toxicity, toxicity_model
from martwright.llm.url_examples import labelled_urls
from martwright.llm.urls import Rule, filter_urls
from martwright.llm.whitening import fit_whitening, identity_error, whiten
from martwright.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files, read them back, and digest each document's ids.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32``.
    """
    path = fresh_dir(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.digest(token_files.read_token_files(spark, path))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of ten words or more of a benchmark item.

    ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted,
    comma-joined item ids) and ``contaminated``.
    """
    found = find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity ``score`` from a model trained on two thirds of the labelled documents.

    ``doc_id``, ``held_out`` (never trained on), ``score`` and ``predicted`` (1 from 0.7 on).
    """
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, with the targets of its source."""
    mixed = mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language from a network trained on two thirds of the documents.

    ``doc_id``, ``held_out`` (never trained on), ``lang_pred`` and ``score``.
    """
    docs = _table(spark, data_dir, "documents")
    found = identify_language(docs, language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


URL_RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
             Rule("net", "/es/", "block"), Rule("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by a rule or else by a model of labelled site names."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each document under a public vocabulary."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(_table(spark, data_dir, "documents"), vocabulary)


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once every line stays only in the first document that holds it.

    ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept_sha256`` of the remaining text.
    """
    kept = dedup_lines(_table(spark, data_dir, "documents"), fresh_dir(spark, "line-dedup"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of nearly equal documents that each document belongs to, named by its smallest ``doc_id``."""
    return jaccard_components(_table(spark, data_dir, "documents"), fresh_dir(spark, "jaccard"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between the vectors of each label whose cosine is 0.98 or more, summed up per vector."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), fresh_dir(spark, "vectors"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to piece ids and decode them again.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the comma-joined ids) and ``decoded_sha256``.
    """
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = decode_pieces(encode_pieces(_table(spark, data_dir, "documents"), model), model)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each.

    ``vec_id``, ``component`` (from 1), ``n`` vectors, ``deviation``, ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error``.
    """
    vectors = _table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    rows = whiten(vectors, model)
    explained = [] if model is None else (model.values / model.trace).tolist() if model.trace else []
    error = identity_error(rows, len(explained))
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"),
                       F.col("deviation").cast("bigint").alias("deviation"), "whitened",
                       F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))
