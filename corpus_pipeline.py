"""From landed documents to training tokens.

Each stage takes what the stage before it kept: documents without a
language go, then toxic ones, then near copies of others, then benchmark
passages are cut out, and the rest is encoded.  Every stage's result is
written to the session's shared checkpoint folder and read back, so a lost
executor never costs more than one stage.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import bpe, decontamination, language_id, simhash, toxicity
from salesloom.llm.batches import table
from salesloom.sources.warehouse import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.keep_identified(docs, language_id.language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_clean(docs, toxicity.toxicity_model(docs, table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents made mostly of them."""
    return decontamination.remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document and the text that they decode to."""
    tokens = bpe.encode_and_decode(docs, bpe.tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", tokens.alias("tokens")).select(
        "doc_id", "lang", "source", F.size("tokens.ids").cast("long").alias("n_tokens"), "tokens.ids", "tokens.decoded")


STAGES = [
    ("language_id", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a landing folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
