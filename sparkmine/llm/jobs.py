"""The text operators as jobs over a folder of tables.

Every job is a function of ``(spark, tables_dir)`` that reads
``<tables_dir>/<table>.parquet`` in full and returns one DataFrame.  Digest columns
stand for long outputs (token lists, texts), so results can be compared and joined
without moving the texts again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import (
    bpe, chat, decontaminate, embeddings, language, licenses, line_dedup, neighbours, ngram_lm, periodic, shards, simhash, spelling,
)
from sparkmine.runtime import run_folder
from sparkmine.sources.tables import read_table

SHARDS = 8
SHINGLE_WORDS = 3
SIMHASH_DISTANCE = 3


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def id_remainder(divisor: int) -> Column:
    """A fixed fold of a document: the checksum of its id, written as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with where and how closely they match."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_duplicate_texts(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, SIMHASH_DISTANCE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and spans of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(5) == 0
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    decoded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), bpe.read_vocabulary(tokenizer_path()))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns``; sizes and digests of its turns and loss text, read back from the output."""
    found = chat.read_back(chat.format_conversations(turns))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "rewrites_history",
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood of every document under a word-pair model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(7) == 2
    model = ngram_lm.train_ngram_model(docs.where(~held_out), run_folder(spark, "ngram-model"))
    return ngram_lm.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, near-copy group and representative of every embedding."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in documents."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, place in it and virtual slot of every document; shards have near equal bytes."""
    placed = shards.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS, run_folder(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with passages removed that an earlier document holds already."""
    return line_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of ``docs`` with the more frequent word each is probably a variant of."""
    return spelling.spelling_variants(spelling.count_words(docs))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: periodic stretches of words, the longest one, and digests of all and of the text without repeats."""
    found = periodic.collapse_runs(docs)
    ordered = F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_min(ordered)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
