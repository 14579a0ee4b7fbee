"""Near-duplicate documents by SimHash fingerprints and deletion variants.

Two 64-bit fingerprints that differ in at most ``k`` bits are cut into
``k // 2 + 1`` segments; then one segment differs in at most one bit. Every
fingerprint is indexed under each of its segments with each single bit blanked
out, so such a pair meets in an equality join, where the whole fingerprints
are compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The signed 64-bit SimHash of a UTF-8 text: a bit is set if it is set in
    more than half of the shingles' XXH64 values. A text of fewer words than a
    shingle is one shingle; a null text or one without words gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(len(words) - words_per_shingle + 1, 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    ends = ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _SHINGLES_AT_ONCE):
        shingles = [joined[a:b] for a, b in zip(starts[i : i + _SHINGLES_AT_ONCE], ends[i : i + _SHINGLES_AT_ONCE])]
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def blanked_segments(column: str, bits: int) -> list:
    """One key per bit of the fingerprint: the segment around that bit with the
    bit blanked out, and the bit's position above it. ``bits`` is 2 or more."""
    count = bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        width = high - low
        for bit in range(width):
            kept = ((1 << width) - 1) & ~(1 << bit)
            keys.append(F.shiftrightunsigned(column, low).bitwiseAND(F.lit(kept)) + F.lit((low + bit) << width))
    return keys


def spanning_links(keys: np.ndarray, prints: np.ndarray, bits: int):
    """Links between fingerprints of one key that differ in at most ``bits``
    bits, as few as keep the same fingerprints connected. ``keys`` is sorted.

    All pairs of a key are compared, but the pairs are never held: each pass
    compares the rows a fixed distance apart."""
    label, here, apart = np.arange(len(keys)), np.arange(len(keys)), 0
    while len(here):
        apart += 1
        here = here[: np.searchsorted(here, len(keys) - apart)]
        here = here[keys[here] == keys[here + apart]]
        open_ = here[label[here] != label[here + apart]]
        near = open_[np.bitwise_count(prints[open_] ^ prints[open_ + apart]) <= bits]
        for i in near.tolist():
            a, b = i, i + apart
            while label[a] != a:
                a = label[a]
            while label[b] != b:
                b = label[b]
            if a != b:
                label[max(a, b)] = min(a, b)
                yield i, i + apart
        if len(near):
            while (label != label[label]).any():
                label = label[label]


def near_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of column ``print``
    exactly as all pairs with at most ``bits`` differing bits would."""

    def meet(batches):
        held = pd.DataFrame({"key": np.array([], np.int64), "print": np.array([], np.int64)})
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            whole = int(np.searchsorted(held["key"].to_numpy(), held["key"].max()))
            yield links(held.iloc[:whole])
            held = held.iloc[whole:]
        yield links(held)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy()
        pairs = np.array(list(spanning_links(rows["key"].to_numpy(), values.view(np.uint64), bits)), int).reshape(-1, 2)
        return pd.DataFrame({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

    keyed = prints.select("print", F.explode(F.array(*blanked_segments("print", bits))).alias("key"))
    return keyed.select("key", "print").repartition("key").sortWithinPartitions("key", "print").mapInPandas(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 4, bits: int = 4) -> DataFrame:
    """Per row of ``docs``: its key, its ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest key among the documents that chains of
    fingerprints with at most ``bits`` differing bits connect it with.

    Copies share a fingerprint and are compared once. Texts without words have
    the fingerprint zero, which links like any other. A null key never is a
    component's smallest unless the component has no other.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(value, words_per_shingle) for value in texts], dtype="int64")

    rows = stored(docs.select(F.col(key).alias("id"), simhash(F.col(text).cast("binary")).alias("print")), new_work_dir(docs.sparkSession, "simhash"))
    prints = rows.groupBy("print").agg(F.min("id").alias("id"))
    components = connected_components(near_fingerprints(prints, bits))
    member = prints.join(components, prints["print"] == components["node"], "left").select("print", "id", F.coalesce("component", "print").alias("component"))
    smallest = member.groupBy("component").agg(F.min("id").alias("component_id"))
    named = member.join(smallest, "component").select("print", "component_id")
    return rows.join(named, "print").select(F.col("id").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
