"""Drawing the documents that look most like a target collection.

Words are hashed into buckets. A bucket's gain says how much more common its
words are in the target than in the corpus, and a document weighs the sum of its
words' gains. Random noise of the right shape turns the highest scores into a
weighted sample without replacement. The score that divides the drawn documents
from the others is found by counting: each job counts the documents up to
several thresholds at once and so narrows the range. Only the drawn ones are
sorted, in ranges, for their ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

#: Every byte in lower case if it belongs to a word (0-9, a-z, all but ASCII), else a space.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_WORDS_KEPT, _LONGEST_KEPT = 500_000, 40
_THRESHOLDS = 16
_LAST = np.iinfo(np.int64).max


class WordBuckets(dict):
    """The bucket of each word or run of words; those seen lately are remembered."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        bucket = zlib.crc32(word) % self.buckets
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _WORDS_KEPT:
                self.clear()
            self[word] = bucket
        return bucket

    def of_text(self, text: str | None, longest_run: int) -> tuple[int, np.ndarray]:
        """How many words a text has, and the buckets of all its runs of words."""
        words = (text or "").encode().translate(_WORD_BYTES).split()
        runs = list(words)
        for size in range(2, longest_run + 1):
            runs += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        return len(words), np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, text: str, buckets: int, longest_run: int) -> np.ndarray:
    """How often each bucket occurs in a table. Every task sends its sums only."""

    def count(batches):
        known, sums = WordBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch["text"]:
                sums += np.bincount(known.of_text(value, longest_run)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(sums), "n": sums[sums > 0]})

    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    sums = np.zeros(buckets, np.int64)
    for row in found.collect():
        sums[row.bucket] = row.n
    return sums


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that
    in the corpus, with one more occurrence in every bucket."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def last_of_first(rows: DataFrame, order: Sequence[str], wanted: int) -> list[int]:
    """The values that the ``wanted``-th row has in the whole-number columns
    ``order``, by which rows are taken to be sorted. Each value is narrowed down
    by exact counts; nothing is sorted."""
    found = []
    for name in order:
        low, high = rows.agg(F.min(name), F.max(name)).first()
        while low < high:
            cuts = sorted({low + (high - low) * i // _THRESHOLDS for i in range(_THRESHOLDS)})
            counts = rows.agg(*[F.count_if(F.col(name) <= cut) for cut in cuts]).first()
            short = sum(n < wanted for n in counts)
            low, high = cuts[short - 1] + 1 if short else low, cuts[short] if short < len(cuts) else high
        wanted -= rows.where(F.col(name) < low).count()
        rows = rows.where(F.col(name) == low)
        found.append(low)
    return found


def with_ranks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 on by ``order``, from a sort in
    ranges: a row's place in its range, after the rows of all earlier ranges."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, new_work_dir(rows.sparkSession, "ranks")).withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(sizes), "_range").select(*rows.columns, (F.col("_before") + place + 1).alias("rank"))


def rank_by_target(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 10,
    least_words: int = 20,
    buckets: int = 10_000,
    longest_run: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """One row per document: ``key`` (a whole number), ``n_features`` (its runs of
    up to ``longest_run`` words), ``weight``, ``score`` and ``rank``, which is null
    unless the document is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent
    are drawn, rounded down. Equal scores go to the smaller key, null keys last;
    of rows that repeat a key any may be drawn first. A null text has no words,
    and neither table needs to have rows. Other columns may have any name.
    """
    gains = bucket_gains(*(bucket_counts(table, text, buckets, longest_run) for table in (docs, target)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        known, rows = WordBuckets(buckets), []
        for value in texts:
            words, found = known.of_text(value, longest_run)
            rows.append((words, len(found), gains[found].sum()))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = docs.select(F.col(key).cast("long").alias("id"), weigh(text).alias("_w")).select("id", "_w.*")
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    places = {"_score": -F.col("score"), "_key": F.coalesce("id", F.lit(_LAST)), "_row": F.monotonically_increasing_id()}
    scored = stored(scored.withColumns(places), new_work_dir(docs.sparkSession, "resampling"))

    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        last = last_of_first(scored.where(able), list(places), wanted)
        drawn = able & (F.struct(*places) <= F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(places, last)]))
    ranked = with_ranks(scored.where(drawn), list(places)).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias(key), "n_features", "weight", "score", "rank")
