"""The operators of this package applied to whole tables of a folder.

Each job takes a session and a folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``. Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    copies,
    decontamination,
    infill,
    katz,
    language,
    lines,
    packing,
    resampling,
    search,
    secrets,
    simhash,
    substrings,
    tokens,
)
from meterlake.plans.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def key_remainder(divisor: int) -> Column:
    """The CRC-32 of the document's key, written as text, modulo ``divisor``:
    a split into learning and held-out rows that no other column affects."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that 50-byte strings of earlier documents cover."""
    found = substrings.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(key_remainder(3) == 1, F.lit(False))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with place and size of each."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document, learnt from six sevenths of them."""
    held_out = F.coalesce(key_remainder(7) == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scores = katz.score_texts(docs, ~F.col("held_out"))
    return scores.select("doc_id", F.coalesce(key_remainder(7) == 2, F.lit(False)).alias("held_out"), *scores.columns[1:])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in each document."""
    return secrets.find_secrets(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat earlier ones, exactly or nearly."""
    return lines.repeated_lines(read_table(spark, folder, "documents")).drop("mark")


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for filling in its middle: the form, the parts'
    lengths and checksums of the new text and of what it is turned back into."""
    found = infill.rearrange_texts(read_table(spark, folder, "documents"))
    restored = infill.restored_text(found.output, found.form)
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn for their likeness to the benchmark."""
    return resampling.rank_by_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for each document, of all with the same text."""
    return copies.find_copies(read_table(spark, folder, "documents"))
