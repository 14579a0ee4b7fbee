"""Finding benchmark passages in training documents by spaced seeds.

A seed is a fixed mask over neighbouring words: some positions count, the
others are ignored. The masks are chosen so that passages which differ in no more
substituted words than allowed agree under some mask at some place. Hashes of all masked places of the benchmark are
joined with those of every document, and around each hit the aligned words are
compared.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Which of neighbouring words count (1) or are ignored (0). One of these fits
#: every passage of 12 or more words of which four fifths are equal.
MASKS = ("110111", "11111")
_BENCHMARK_BYTES = 16 << 20
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation and white space separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that count from each position on; zero where one of
    them is unknown (number 0)."""
    counted = [i for i, c in enumerate(mask) if c == "1"]
    n = max(len(words) - len(mask) + 1, 0)
    mixed, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in counted:
        part = words[i : i + n]
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        known &= part > 0
    return np.where(known, mixed | np.uint64(1), np.uint64(0))


def masks_for(size: int, least_words: int, share: float) -> tuple[str, ...]:
    """Masks of which one fits every tolerated overlap with a text of ``size``
    words. Where ``MASKS`` are not enough, it is as many neighbouring words as
    stay equal somewhere, however the substituted words are placed."""
    least = min(size, least_words)
    if least >= 12 and share >= 0.8:
        return MASKS
    run = size
    for n in range(max(least, 1), size + 1):
        changed = min(int((1 - share) * n + 1e-6), n - 1)
        run = min(run, -(-(n - changed) // (changed + 1)))
    return ("1" * run,)


class SeedIndex:
    """The masked places of benchmark texts."""

    def __init__(self, items, texts, least_words: int, share: float):
        self.items, self.least_words, self.share = list(items), least_words, share
        self.numbers: dict[bytes, int] = {}
        self.words = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(t)], np.uint64) for t in texts]
        self.seeds, fitting = [], defaultdict(list)
        for i, w in enumerate(self.words):
            for mask in masks_for(len(w), least_words, share) if len(w) else ():
                fitting[mask].append(i)
        for mask, users in fitting.items():
            hashes = [masked_hashes(self.words[i], mask) for i in users]
            item = np.repeat(users, list(map(len, hashes)))
            place = np.concatenate([np.zeros(0, int), *(np.arange(len(h)) for h in hashes)])
            flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
            order = np.argsort(flat, kind="stable")
            self.seeds.append((mask, flat[order], item[order], place[order]))

    def overlaps(self, text: str | None) -> list[dict]:
        """The longest tolerated overlap with each benchmark text."""
        words = words_of(text)
        own = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))
        lines: set[tuple[int, int]] = set()
        for mask, hashes, item, place in self.seeds:
            mine = masked_hashes(own, mask)
            at = np.flatnonzero(mine)
            low, high = (np.searchsorted(hashes, mine[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                lines.update(zip(item[a:b].tolist(), (i - place[a:b]).tolist()))
        best: dict[int, dict] = {}
        for item, shift in sorted(lines):
            start, theirs = max(shift, 0), self.words[item]
            same = own[start : shift + len(theirs)] == theirs[start - shift : len(own) - shift]
            a, b = longest_stretch(same, self.share)
            if b - a >= min(self.least_words, len(theirs)) and b - a > best.get(item, {"n_words": 0})["n_words"]:
                best[item] = {"item_id": str(self.items[item]), "start_word": start + a, "n_words": b - a, "n_same": int(same[a:b].sum())}
        return list(best.values())


def longest_stretch(same: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch (start, end) that begins and ends with equal words and
    of whose words at least ``share`` are equal."""
    balance = np.append(0.0, np.cumsum(np.where(same, 1 - share, -share))) + 1e-9 * np.arange(len(same) + 1)
    best, places = (0, 0), np.flatnonzero(same)
    highest = np.maximum.accumulate(balance[::-1])[::-1]
    for a in places.tolist():
        if len(same) - a <= best[1] - best[0]:
            break
        b = int(np.searchsorted(-highest, -balance[a], "right")) - 1
        while b > a and not same[b - 1]:
            b -= 1
        if b - a > best[1] - best[0] and balance[b] >= balance[a]:
            best = (a, b)
    return best


def benchmark_overlaps(benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", least_words: int = 12, share: float = 0.8) -> Column:
    """A column of the overlaps of ``text`` with the benchmark: item_id (as
    text), start_word, n_words and n_same.

    An overlap has at least ``least_words`` aligned words, or all of a shorter
    benchmark text, begins and ends with equal words, and at least ``share`` of
    its words are equal. Benchmark texts that are null or without words match
    nothing. The benchmark is sent to the tasks in parts of bounded size; each part is one more
    function over the same scan of the documents.
    """
    rows = benchmark.select(F.col(item).alias("i"), F.col(item_text).alias("t")).where("t is not null")
    parts = 1 + (rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // _BENCHMARK_BYTES
    found = []
    for part in range(parts):
        held = rows.where(F.pmod(F.xxhash64("i", "t"), F.lit(parts)) == part).orderBy("i", "t").toPandas()
        index = SeedIndex(held["i"], held["t"], least_words, share)
        found.append(_overlaps_with(benchmark.sparkSession.sparkContext.broadcast(index))(text))
    return F.concat(*found)


def _overlaps_with(index):
    @F.pandas_udf("array<struct<item_id string, start_word int, n_words int, n_same int>>")
    def overlaps(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.overlaps(value) for value in texts], dtype=object)

    return overlaps


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """A row for each document and benchmark text that overlap: the document's
    key, item_id, start_word, n_words and n_same. Clean documents have none."""
    kind = benchmark.select(F.col(item)).schema[0].dataType
    rows = docs.select(F.col(key), F.explode(benchmark_overlaps(benchmark, text, item)).alias("o")).select(F.col(key), "o.*")
    return rows.withColumn("item_id", F.col("item_id").cast(kind))
