"""Scoring texts with a Katz back-off bigram model of the corpus.

Bigram counts are discounted by Good-Turing estimates, and what they give up
goes to the unigram model by back-off weights that make each history's
probabilities sum to one exactly. Unseen words share one unknown word.

The model lives in two tables, cut by hash into buckets: words with their
counts, and word pairs by history. Texts are numbered once, in chunks of
bounded size. Chunks ask the word table for counts, then send their tokens to
the buckets of their histories, where each token is looked up: a seen pair has
its discounted probability, any other falls back to the word's. Only sums per
document return. After an unseen word only the word's own chance counts, so such
tokens are scored in their chunk and not sent. A frequent history is spread over all buckets by its next
word; no more such histories exist than four times the buckets. The number of
buckets follows the number of chunks, so that buckets do not grow with the input.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import expand, expand_all, squeeze
from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

_CHUNK_BYTES = 8 << 20
#: Sums of log-probabilities travel as whole multiples of this part.
_PART = 1e-10
#: Pairs seen more often than this are not discounted.
_RELIABLE = 5
_END = b"\n"
_UNKNOWN = 0


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def discounts(repeats, highest: int = _RELIABLE) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``highest`` + 1 (the last stands for
    all larger counts and is one), from the number of entries seen once, twice,
    and so on. Where these are too few or too uneven for factors between zero
    and one, half a count is taken off instead."""
    n = np.array([0, *repeats], float)
    r = np.arange(1, highest + 1)
    factors = np.ones(highest + 2)
    factors[r] = 1 - 0.5 / r
    if (n[1:] > 0).all():
        large = (highest + 1) * n[highest + 1] / n[1]
        found = ((r + 1) * n[r + 1] / (r * n[r]) - large) / (1 - large) if large != 1 else np.zeros(highest)
        factors[r] = np.where((found > 0) & (found < 1), found, factors[r])
    return factors


def repeats_of(counts: np.ndarray) -> list[int]:
    """How many entries have each of the counts 1 to the last that discounts need."""
    return np.bincount(np.minimum(counts, _RELIABLE + 2), minlength=_RELIABLE + 3)[1 : _RELIABLE + 2].tolist()


def word_chances(counts: np.ndarray, total: int, factors: np.ndarray, kept: float) -> np.ndarray:
    """Unigram probabilities; a word without a count is the unknown word, which
    has what the discounts leave: 1 - ``kept``."""
    return np.where(counts > 0, factors[np.minimum(counts, _RELIABLE + 1)] * counts / total, 1 - kept)


def backed_off(counts, chances, seen, kept, known) -> np.ndarray:
    """log10 probabilities of words after histories: ``counts`` of the pairs,
    the words' unigram ``chances``, and of each history the tokens ``seen``
    after it, the share ``kept`` by its discounted pairs, and the unigram
    chances of its ``known`` next words."""
    full = kept >= 1 - 1e-12  # nothing was discounted: one unseen token is added
    total = seen + full
    kept = np.where(full, seen / np.maximum(total, 1), kept)
    spare = np.where(seen > 0, (1 - kept) / np.maximum(1 - known, 1e-300), 1.0)
    return np.log10(np.where(counts > 0, counts / np.maximum(total, 1), spare * chances))


def tokens_sent(before, spread, owner, number, count) -> list[bytes]:
    """Tokens, sorted by the word before them, for the way to a bucket. Words
    come with their counts once; each token names its word's place there."""
    words, first, place = np.unique(number, return_index=True, return_inverse=True)
    return [squeeze(x) for x in (np.diff(before, prepend=0), spread, owner, place, np.diff(words, prepend=0), count[first])]


def tokens_received(data) -> tuple[np.ndarray, ...]:
    """What ``tokens_sent`` was given."""
    before, spread, owner, place, words, count = map(expand, data)
    return np.cumsum(before), spread, owner, np.cumsum(words)[place], count[place]


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted hashes, and the end of the last one."""
    return np.append(np.searchsorted(hashes, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)), len(hashes))


def number_words(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """Chunks of documents: keys, whether each is learnt from, its number of
    tokens, the chunk's distinct words as sorted hashes, and each token's place
    among them."""

    def chunks(batches):
        made = TaskContext.get().partitionId() << 32
        numbers, keys, learnt, tokens, size = _Numbers(), [], [], [], 0

        def row():
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            order = np.argsort(hashes, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            lengths = np.array(list(map(len, tokens)))
            return pd.DataFrame({"chunk": [made], "keys": [keys], "learnt": [squeeze(np.array(learnt))], "lengths": [squeeze(lengths)], "words": [hashes[order].tobytes()], "tokens": [squeeze(place[np.concatenate(tokens)])]})

        for batch in batches:
            for name, use, value in zip(batch["key"], batch["learn"], batch["text"]):
                words = (value or b"").lower().split()
                words.append(_END)
                keys.append(name)
                learnt.append(int(use))
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(value or b"") + 100
                if size >= _CHUNK_BYTES:
                    yield row()
                    made += 1
                    numbers, keys, learnt, tokens, size = _Numbers(), [], [], [], 0
        if keys:
            yield row()

    rows = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).cast("binary").alias("text"))
    return rows.mapInPandas(chunks, "chunk long, keys array<string>, learnt binary, lengths binary, words binary, tokens binary")


def count_words(chunks: DataFrame, buckets: int) -> DataFrame:
    """The word table: per bucket the hashes and counts of its words with totals
    (chunk null), and each chunk's answer, the numbers and counts of its words."""

    def ask(batches):
        for batch in batches:
            for c in batch.itertuples():
                hashes = np.frombuffer(c.words, np.uint64)
                use = np.repeat(expand(c.learnt), expand(c.lengths)).astype(bool)
                counts = np.bincount(expand(c.tokens)[use], minlength=len(hashes))
                edges = bucket_edges(hashes, buckets)
                yield pd.DataFrame([(b, c.chunk, hashes[i:j].tobytes(), squeeze(counts[i:j])) for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j], columns=["bucket", "chunk", "words", "counts"])

    def total(asked: pd.DataFrame) -> pd.DataFrame:
        bucket, parts = asked["bucket"].iloc[0], [np.frombuffer(raw, np.uint64) for raw in asked["words"]]
        words, where = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(where, weights=expand_all(asked["counts"]), minlength=len(words)).astype(np.int64)
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(1, len(words) + 1)
        numbers = np.where(counts > 0, rank * buckets + bucket, _UNKNOWN)
        rows = [(bucket, None, words[counts > 0].tobytes(), squeeze(counts[counts > 0]), int(counts.sum()), int((counts > 0).sum()), repeats_of(counts))]
        ends = np.cumsum(list(map(len, parts)))
        for chunk, i, j in zip(asked["chunk"], [0, *ends], ends):
            rows.append((bucket, chunk, squeeze(numbers[where[i:j]]), squeeze(counts[where[i:j]]), 0, 0, []))
        return pd.DataFrame(rows, columns=["bucket", "chunk", "words", "counts", "tokens", "types", "repeats"]).astype({"chunk": "Int64"})

    asked = chunks.select("chunk", "learnt", "lengths", "words", "tokens").mapInPandas(ask, "bucket long, chunk long, words binary, counts binary")
    return asked.groupBy("bucket").applyInPandas(total, "bucket long, chunk long, words binary, counts binary, tokens long, types long, repeats array<long>")


def _summed_repeats(table: DataFrame) -> list[int]:
    row = table.agg(*(F.sum(F.get("repeats", F.lit(i))).alias(str(i)) for i in range(_RELIABLE + 1))).first()
    return [n or 0 for n in row]


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_tokens``, ``n_known`` (tokens seen in
    the rows where ``learn`` holds), ``train_tokens`` (all tokens there),
    ``base_score`` (log10 by add-one unigrams) and ``score`` (log10 by the
    back-off model).

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end per text; a null text has the end only. Rows for which ``learn`` is
    null are not learnt from. Without any such row all words are unknown.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "katz")

    def kept(table: DataFrame, name: str) -> DataFrame:
        return stored(table, f"{folder}/{name}")

    chunks = kept(number_words(docs, key, text, learn), "chunks")
    buckets = max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), chunks.count())
    words = kept(count_words(chunks, buckets), "words")
    tokens, types = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("types")).first())
    word_repeats = _summed_repeats(words)
    word_factors = discounts(word_repeats)
    r = np.arange(1, _RELIABLE + 1)
    share = 1 - float((np.array(word_repeats[:_RELIABLE]) * r * (1 - word_factors[r])).sum()) / max(tokens, 1)
    all_tokens = tokens + (share >= 1 - 1e-12)  # the unknown word always has a share
    share = min(share, 1.0) * tokens / max(all_tokens, 1)
    frequent = tokens / (4 * buckets)

    def chances(counts: np.ndarray) -> np.ndarray:
        return word_chances(counts, max(all_tokens, 1), word_factors, share)

    def send(batches):
        for batch in batches:
            for c in batch.itertuples():
                place, lengths = expand(c.tokens), expand(c.lengths)
                number, count = expand_all(a["words"] for a in c.answers)[place], expand_all(a["counts"] for a in c.answers)[place]
                starts = np.cumsum(lengths) - lengths
                base = np.add.reduceat(np.log10((count + 1) / (tokens + types + 1)), starts)
                known = np.add.reduceat((count > 0).astype(np.int64), starts)
                before, times = np.roll(number, 1), np.roll(count, 1)
                alone = np.add.reduceat(np.where(times > 0, 0.0, np.log10(chances(count))), starts)
                yield pd.DataFrame({"bucket": [c.chunk % buckets], "chunk": [c.chunk], "keys": [c.keys], "data": [[squeeze(lengths), squeeze(known), base.tobytes(), alone.tobytes()]]})
                owner = np.repeat(np.arange(len(lengths)) * 2 + expand(c.learnt), lengths)
                before, times, owner, number, count = (x[times > 0] for x in (before, times, owner, number, count))
                bucket = (before + np.where(times > frequent, number, 0)) % buckets
                order = np.lexsort((before, bucket))
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                columns = [x[order] for x in (before, times > frequent, owner, number, count)]
                yield pd.DataFrame([(b, c.chunk, None, tokens_sent(*(x[i:j] for x in columns))) for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j], columns=["bucket", "chunk", "keys", "data"])

    def gather(sent: pd.DataFrame) -> pd.DataFrame:
        whole = sent["keys"].notna()
        out, sent = [(None, c, k, list(d), []) for c, k, d in zip(sent["chunk"][whole], sent["keys"][whole], sent["data"][whole])], sent[~whole]
        if len(sent):
            parts = list(map(tokens_received, sent["data"]))
            before, spread, owner, number, count = map(np.concatenate, zip(*parts))
            source = np.repeat(np.arange(len(sent)), [len(part[0]) for part in parts])
            order = np.lexsort((number, before))
            before, spread, number, count, owner, source = (x[order] for x in (before, spread, number, count, owner, source))
            new = np.append(True, (before[1:] != before[:-1]) | (number[1:] != number[:-1]))
            first = np.flatnonzero(new)
            seen = np.add.reduceat(owner & 1, first)
            pairs = [before[first], number[first], seen, count[first], spread[first], np.diff(np.append(first, len(new)))]
            out.append((sent["bucket"].iloc[0], None, None, [squeeze(x) for x in (*pairs, source, owner >> 1, sent["chunk"].to_numpy())], repeats_of(seen)))
        return pd.DataFrame(out, columns=["bucket", "chunk", "keys", "data", "repeats"]).astype({"bucket": "Int64", "chunk": "Int64"})

    answers = words.where("chunk is not null").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "words", "counts"))).alias("answers"))
    sent = chunks.select("chunk", "keys", "learnt", "lengths", "tokens").join(answers, "chunk").mapInPandas(send, "bucket long, chunk long, keys array<string>, data array<binary>")
    pairs = kept(sent.groupBy("bucket").applyInPandas(gather, "bucket long, chunk long, keys array<string>, data array<binary>, repeats array<long>"), "pairs")
    factors = discounts(_summed_repeats(pairs))
    table = pairs.where("bucket is not null").select("data")

    def histories(before, seen, count):
        """Of each history here: where it starts, its tokens, those its
        discounted pairs keep, and the unigram chances of its next words."""
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        held = seen * factors[np.minimum(seen, _RELIABLE + 1)]
        return first, *(np.add.reduceat(x, first) for x in (seen.astype(float), held, np.where(seen > 0, chances(count), 0.0)))

    def spread_histories(batches):
        for batch in batches:
            for data in batch["data"]:
                before, _, seen, count, spread = map(expand, data[:5])
                first, *sums = histories(before, seen, count)
                rows = pd.DataFrame(dict(zip(("before", "seen", "kept", "known"), (before[first], *sums))))
                yield rows[spread[first] > 0]

    sums = table.mapInPandas(spread_histories, "before long, seen double, kept double, known double").groupBy("before").agg(F.sum("seen"), F.sum("kept"), F.sum("known")).orderBy("before").toPandas().to_numpy(float)

    def look_up(batches):
        for batch in batches:
            for data in batch["data"]:
                before, _, seen, count, spread, times, source, owner, chunk = map(expand, data)
                first, *local = histories(before, seen, count)
                local = np.array(local)
                wide = np.flatnonzero(spread[first])
                local[:, wide] = sums[np.searchsorted(sums[:, 0], before[first[wide]]), 1:].T
                total, held, known = np.repeat(local, np.diff(np.append(first, len(before))), axis=1)
                value = np.where(seen > 0, seen * factors[np.minimum(seen, _RELIABLE + 1)], 0.0)
                value = np.where(held >= total * (1 - 1e-12), seen, value)
                value = backed_off(value, chances(count), total, held / np.maximum(total, 1), known)
                value = np.repeat(value, times)
                order = np.argsort(source, kind="stable")
                edges = np.searchsorted(source[order], np.arange(len(chunk) + 1))
                yield pd.DataFrame({"chunk": chunk, "keys": None, "data": [[squeeze(np.rint(np.bincount(owner[o], weights=-value[o]).clip(0) / _PART).astype(np.int64))] for o in (order[i:j] for i, j in zip(edges, edges[1:]))]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows[rows["keys"].notna()].iloc[0]
        lengths, known, base, alone = whole["data"]
        score = np.frombuffer(alone, float).copy()
        for (part,) in rows["data"][rows["keys"].isna()]:
            part = expand(part)
            score[: len(part)] -= part * _PART
        return pd.DataFrame({"key": whole["keys"], "n_tokens": expand(lengths), "n_known": expand(known), "train_tokens": tokens, "base_score": np.frombuffer(base, float), "score": score})

    parts = table.mapInPandas(look_up, "chunk long, keys array<string>, data array<binary>").union(pairs.where("bucket is null").select("chunk", "keys", "data"))
    scores = parts.groupBy("chunk").applyInPandas(add_up, "key string, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scores.select(F.col("key").cast(docs.select(F.col(key)).schema[0].dataType).alias(key), *scores.columns[1:])
