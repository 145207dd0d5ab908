"""From raw documents to training tokens, one operator after the other.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/tables')"

Each stage takes the documents its predecessor kept and returns a table of the same
columns, except the last, which returns tokens.  ``run`` writes every stage as Parquet
under the session's checkpoint folder and reads it back, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import bpe, decontaminate, language, line_dedup, simhash
from sparkmine.llm.jobs import SHINGLE_WORDS, SIMHASH_DISTANCE, tokenizer_path
from sparkmine.runtime import run_folder
from sparkmine.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the model is learned from the labelled ones."""
    return language.in_known_languages(docs, language.train_language_model(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document too, and count the characters anew."""
    cut = line_dedup.drop_repeated_passages(docs.drop("n_chars"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_text_per_group(docs, SHINGLE_WORDS, SIMHASH_DISTANCE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, token_ids`` and the ``text`` decoded from them, for a look at what the model will see."""
    return bpe.encode_and_decode(docs, bpe.read_vocabulary(tokenizer_path()))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``; returns the last stage's table."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
