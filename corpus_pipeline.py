"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the input tables. All but the last return the columns of documents;
the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import decontamination, language, lines, packing, simhash
from meterlake.llm.queries import tokenizer_file
from meterlake.plans.tables import read_table
from meterlake.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes that language."""
    found = language.identify_languages(docs, language.fit_languages(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones have, if any line is left."""
    left = lines.remove_repeated_lines(docs).where("size(removed_lines) = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates. Documents without a
    doc_id stay, as nothing tells which of them comes first."""
    later = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    overlaps = decontamination.benchmark_overlaps(read_table(spark, folder, "benchmark"))
    return docs.where(F.size(overlaps) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table. Each stage's result is written to the
    shared checkpoint folder and read again by the next."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
