"""Removing long byte strings that an earlier document already has.

Every string of the given length is represented by its anchor, the 16-byte run
in it with the smallest hash, so equal strings have equal anchors wherever they
stand. Documents send the neighbourhood of each anchor to the bucket of the
anchor's hash. There the suffixes that start in neighbourhoods of repeated
anchors are sorted deep-shallow: multikey quicksort by eight bytes at a time
down to a shallow depth, then blind tries for the groups that still share a
prefix. Equal strings end up together, and all but those of the smallest key
are repeats. An anchor with many different neighbourhoods would fill one bucket;
its strings go each to the bucket of their own hash instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import expand, squeeze
from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

_CHUNK_BYTES, _BLOCK_BYTES = 8 << 20, 1 << 19
_ANCHOR, _SHALLOW = 16, 24
#: Anchors are frequent with more neighbourhoods than this, counted in chunks
#: that have more than a few of them.
_FREQUENT, _FEW = 4096, 16
_LAST = np.iinfo(np.int64).max


def _eight_bytes(text: np.ndarray, at=slice(None)) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    view = np.ndarray((len(text) - 7,), ">u8", np.ascontiguousarray(text), strides=(1,))
    return view[at].astype(np.uint64)


def _regroup(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by group, then value, and the finer groups in that order."""
    order = np.lexsort((value, group))
    group, value = group[order], value[order]
    return order, np.cumsum(np.append(False, (group[1:] != group[:-1]) | (value[1:] != value[:-1]))) if len(group) else group


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count in turn, its place in ``counts`` and the numbers below it."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - (np.cumsum(counts) - counts)[which]


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` sorted by the ``length`` bytes from there on, as positions in
    ``starts``, and a number that equal strings share and that never falls."""
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    padded = np.append(text, np.zeros(8, np.uint8))

    def shared() -> np.ndarray:
        return np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)

    def refine(rows: np.ndarray, value: np.ndarray) -> None:
        """Sorts ``rows``, whole groups of them, by value and splits the groups."""
        inner, finer = _regroup(group[rows], value)
        order[rows] = order[rows[inner]]
        new = np.append(True, group[1:] != group[:-1])
        new[rows[1:]] |= finer[1:] != finer[:-1]
        np.cumsum(new, out=group)
        np.subtract(group, 1, out=group)

    # Multikey quicksort: a character is eight bytes; equal ones go on with the next.
    for depth in range(0, min(_SHALLOW, length), 8):
        rows = shared()
        if len(rows):
            word = _eight_bytes(padded, starts[order[rows]] + depth)
            refine(rows, word if depth + 8 <= length else word >> np.uint64(8 * (depth + 8 - length)))
    # Blind tries: a node keeps only the depth where its strings first differ
    # and branches by that one byte; strings that never differ are a leaf.
    rows = shared() if length > _SHALLOW else np.zeros(0, int)
    while len(rows):
        first = np.flatnonzero(np.append(True, group[rows][1:] != group[rows][:-1]))
        head = np.repeat(first, np.diff(np.append(first, len(rows))))
        at = starts[order[rows]]
        differ = np.full(len(rows), length)
        for depth in reversed([*range(_SHALLOW, length - 8, 8), max(length - 8, 0)]):
            word = _eight_bytes(padded, at + depth)
            changed = word ^ word[head]
            top = changed & ~(changed >> np.uint64(1))  # keeps the highest bit when rounded to a float
            place = depth + 7 - (np.frexp(top.astype(float))[1] - 1 >> 3)
            differ = np.where(changed > 0, np.minimum(differ, np.maximum(place, 0)), differ)
        branch = np.minimum.reduceat(differ, first)
        open_ = np.repeat(branch < length, np.diff(np.append(first, len(rows))))
        rows, depth = rows[open_], np.repeat(branch, np.diff(np.append(first, len(rows))))[open_]
        if len(rows):
            refine(rows, padded[starts[order[rows]] + depth].astype(np.uint64))
            rows = rows[np.bincount(group)[group[rows]] > 1]
    return order, group


def anchored_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of ``length`` bytes with the same anchor:
    first window, number of windows, anchor and its hash. ``ends`` are those of
    the documents that ``text`` joins; no window crosses them."""
    found = []
    room = np.repeat(ends, np.diff(np.append(0, ends))) - np.arange(len(text)) >= length if len(text) else np.zeros(0, bool)
    for low in range(0, len(text) - length + 1, _BLOCK_BYTES):
        part = text[low : low + _BLOCK_BYTES + length - 1]
        word = _eight_bytes(part)
        mixed = word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ word[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        least = mixed >> np.uint64(20) << np.uint64(20) | np.arange(len(mixed), dtype=np.uint64)
        span, width = 1, length - _ANCHOR + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        windows = np.flatnonzero(room[low : low + len(least)])
        least = least[windows]
        first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(windows) > 1))) if len(windows) else windows
        anchor = (least[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
        found.append((low + windows[first], np.diff(np.append(first, len(windows))), low + anchor, least[first] >> np.uint64(20)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def common_anchors(raw: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of anchors with more than a few different neighbourhoods, and
    how many each has."""
    first, windows, _, mark = anchored_runs(np.frombuffer(raw, np.uint8), ends, length)
    marks, which, times = np.unique(mark.astype(np.int64), return_inverse=True, return_counts=True)
    rows = np.flatnonzero(times[which] > _FEW)
    near = {(m, raw[a:b]) for m, a, b in zip(which[rows].tolist(), first[rows].tolist(), (first + windows + length - 1)[rows].tolist())}
    times = np.bincount(np.fromiter((m for m, _ in near), np.int64, len(near)), minlength=len(marks))
    return marks[times > _FEW], times[times > _FEW]


def split_frequent(raw: bytes, runs: tuple[np.ndarray, ...], frequent: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``runs`` with those of frequent anchors cut into single windows, which
    have the hash of their whole string in place of the anchor's."""
    first, windows, anchor, mark = runs
    cut = np.isin(mark.astype(np.int64), frequent)
    times = np.where(cut, windows, 1)
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    first, windows, anchor, mark, cut = (np.repeat(x, times) for x in (first, windows, anchor, mark.astype(np.int64), cut))
    first = first + place
    mark[cut] = [xxhash.xxh3_64_intdigest(raw[a : a + length]) >> 20 for a in first[cut].tolist()]
    return first, np.where(cut, 1, windows), anchor, mark


def bucket_of(marks: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which runs of each mark meet."""
    return (marks * 0x9E3779B1 >> 13) % buckets


def marks_by_bucket(mark: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct marks of a chunk, sorted, their order by bucket, and where
    each bucket starts in that order."""
    marks = np.unique(mark)
    bucket = bucket_of(marks, buckets)
    order = np.argsort(bucket, kind="stable")
    return marks, order, np.searchsorted(bucket[order], np.arange(buckets + 1))


class _Chunk:
    """Documents in order of their keys, the neighbourhoods that represent
    their windows, those that an earlier document of the chunk has too, and
    those that the same document had before (``again``). The first of these
    stands for all of them."""

    def __init__(self, row, length: int, buckets: int, frequent: np.ndarray):
        self.keys, self.lengths = np.frombuffer(row.keys, np.int64), expand(row.lengths)
        self.raw = zstandard.decompress(row.text)
        self.text, self.ends = np.frombuffer(self.raw, np.uint8), np.cumsum(self.lengths)
        self.first, self.windows, anchor, mark = split_frequent(self.raw, anchored_runs(self.text, self.ends, length), frequent, length)
        owner = self.keys[np.searchsorted(self.ends, self.first, "right")]
        seen: dict[bytes, int] = {}
        near = (self.raw[a:b] for a, b in zip(self.first.tolist(), (self.first + self.windows + length - 1).tolist()))
        self.earliest = np.fromiter(map(seen.setdefault, near, range(len(owner))), np.int64, len(owner))
        self.repeated = owner[self.earliest] < owner
        self.again = ~self.repeated & (self.earliest < np.arange(len(owner)))
        self.mark = mark
        bucket = np.where(self.repeated | self.again, buckets, bucket_of(mark, buckets))
        self.order = np.argsort(bucket, kind="stable")
        self.edges = np.searchsorted(bucket[self.order], np.arange(buckets + 1))
        self.owner, self.anchor = owner, anchor - self.first

    def can_repeat(self, answers, buckets: int) -> np.ndarray:
        """Which runs have an anchor that is in another chunk too, by the
        ``answers`` of the buckets, or in another run of this one."""
        marks, order, edges = marks_by_bucket(self.mark, buckets)
        shared = np.zeros(len(marks), bool)
        for answer in answers if answers is not None else ():
            own = order[edges[answer["bucket"]] : edges[answer["bucket"] + 1]]
            shared[own] = np.unpackbits(np.frombuffer(answer["shared"], np.uint8), count=len(own))
        which = np.searchsorted(marks, self.mark)
        return (shared | (np.bincount(which[~self.repeated & ~self.again], minlength=len(marks)) > 1))[which]

    def covered(self, run: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the repeated windows (run, place in it) start, in their runs and
        in those that these stand for."""
        order = np.argsort(run, kind="stable")
        run, place = run[order], place[order]
        copies = np.flatnonzero(self.again)
        low, high = (np.searchsorted(run, self.earliest[copies], side) for side in ("left", "right"))
        copy, at = _ranges(high - low)
        return np.append(self.first[run] + place, self.first[copies[copy]] + place[low[copy] + at])


def repeated_windows(text: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (neighbourhood, place in it) whose string a neighbourhood of a
    smaller owner has too. Of equal neighbourhoods only one is compared, for the
    smallest owner; all windows of larger owners' copies are repeats."""
    raw, starts = text.tobytes(), np.cumsum(sizes) - sizes
    seen: dict[bytes, int] = {}
    same = np.fromiter((seen.setdefault(raw[a:b], len(seen)) for a, b in zip(starts.tolist(), (starts + sizes).tolist())), np.int64, len(sizes))
    _, one = np.unique(same, return_index=True)
    least = np.full(len(one), _LAST)
    np.minimum.at(least, same, owners)
    found, place = _different_windows(text, starts[one], sizes[one], anchors[one], least, length)
    low, high = (np.searchsorted(found, same, side) for side in ("left", "right"))
    whole = owners > least[same]
    near, at = _ranges(np.where(whole, sizes - length + 1, high - low))
    part = ~whole[near]
    at[part] = place[low[near[part]] + at[part]]
    return near, at


def _different_windows(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``repeated_windows`` of neighbourhoods that all differ."""
    order, group = sort_suffixes(text, starts + anchors, _ANCHOR)
    again = np.sort(order[np.bincount(group, minlength=1)[group] > 1])
    which, place = _ranges(sizes[again] - length + 1)
    near = again[which]
    if not len(near):
        return near, place
    order, group = sort_suffixes(text, starts[near] + place, length)
    owner = owners[near[order]]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    found = np.sort(order[owner > least[group]])
    return near[found], place[found]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Per row of ``docs``: its key, the ``spans`` (start and end) of its UTF-8
    bytes that are covered by strings of ``length`` bytes which also start in a
    row of a smaller key, and the other bytes, joined (``kept``).

    Overlaps count, and strings are judged on the whole input, not on what is
    left. ``key`` is a whole number; rows without one come after all others.
    Rows of equal keys take nothing from each other. A null text is empty.
    ``length`` is between 24 and 256.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "substrings")

    def chunks(batches):
        made, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def row():
            rows.sort(key=lambda r: r[0])
            raw, lengths = b"".join(r[1] for r in rows), np.array([len(r[1]) for r in rows])
            marks, times = common_anchors(raw, np.cumsum(lengths), length)
            return pd.DataFrame({"chunk": [made], "marks": [marks], "times": [times], "keys": [np.array([r[0] for r in rows], np.int64).tobytes()], "missing": [[r[2] for r in rows]], "lengths": [squeeze(lengths)], "text": [zstandard.compress(raw, 3)]})

        for batch in batches:
            for name, value in zip(batch["key"], batch["text"]):
                rows.append((_LAST if name is None else int(name), value or b"", name is None))
                size += len(value or b"") + 100
                if size >= _CHUNK_BYTES:
                    yield row()
                    made, rows, size = made + 1, [], 0
        if rows:
            yield row()

    def offer(batches):
        for batch in batches:
            for row in batch.itertuples():
                raw, ends = zstandard.decompress(row.text), np.cumsum(expand(row.lengths))
                runs = anchored_runs(np.frombuffer(raw, np.uint8), ends, length)
                marks, order, edges = marks_by_bucket(split_frequent(raw, runs, frequent, length)[3], buckets)
                used = np.flatnonzero(np.diff(edges)).tolist()
                steps = [squeeze(np.diff(marks[order[edges[b] : edges[b + 1]]], prepend=0)) for b in used]
                yield pd.DataFrame({"bucket": used, "chunk": row.chunk, "marks": steps})

    def meet(offered: pd.DataFrame) -> pd.DataFrame:
        marks = [np.cumsum(expand(raw)) for raw in offered["marks"]]
        _, which, times = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
        shared = np.split(times[which] > 1, np.cumsum([len(m) for m in marks])[:-1])
        return pd.DataFrame({"chunk": offered["chunk"], "bucket": offered["bucket"], "shared": [np.packbits(x).tobytes() for x in shared]})

    def send(batches):
        for batch in batches:
            for row in batch.itertuples():
                c, out = _Chunk(row, length, buckets, frequent), []
                possible = c.can_repeat(row.shared, buckets)
                for b in np.flatnonzero(np.diff(c.edges)).tolist():
                    own = c.order[c.edges[b] : c.edges[b + 1]]
                    places = np.flatnonzero(possible[own])
                    if not len(places):
                        continue
                    own = own[places]
                    size = c.windows[own] + length - 1
                    near = b"".join([c.raw[a:z] for a, z in zip(c.first[own].tolist(), (c.first[own] + size).tolist())])
                    owner = c.owner[own]
                    out.append((b, row.chunk, zstandard.compress(near, 3), squeeze(size), squeeze(c.anchor[own]), int(owner[0]), squeeze(np.diff(owner, prepend=owner[0])), squeeze(np.diff(places, prepend=0))))
                yield pd.DataFrame(out, columns=["bucket", "chunk", "near", "sizes", "anchors", "least", "owners", "places"])

    def compare(sent: pd.DataFrame) -> pd.DataFrame:
        text = np.frombuffer(b"".join(map(zstandard.decompress, sent["near"])), np.uint8)
        sizes, anchors = ([expand(raw) for raw in sent[c]] for c in ("sizes", "anchors"))
        owners = [low + np.cumsum(expand(raw)) for low, raw in zip(sent["least"], sent["owners"])]
        near, place = repeated_windows(text, *map(np.concatenate, (sizes, anchors, owners)), length)
        ends = np.cumsum([len(s) for s in sizes])
        cuts = np.searchsorted(near, np.append(0, ends))
        near = np.concatenate([np.cumsum(expand(raw)) for raw in sent["places"]])[near]
        rows = [(c, b, squeeze(near[i:j]), squeeze(place[i:j])) for c, b, i, j in zip(sent["chunk"], sent["bucket"], cuts, cuts[1:])]
        return pd.DataFrame(rows, columns=["chunk", "bucket", "near", "place"])

    def remove(batches):
        for batch in batches:
            for row in batch.itertuples():
                c = _Chunk(row, length, buckets, frequent)
                change = np.zeros(len(c.text) + 1, np.int32)
                np.add.at(change, c.first[c.repeated], 1)
                np.add.at(change, (c.first + c.windows + length - 1)[c.repeated], -1)
                found = [(c.order[c.edges[a["bucket"]] + expand(a["near"])], expand(a["place"])) for a in (row.answers if row.answers is not None else ())]
                if found:
                    start = c.covered(*map(np.concatenate, zip(*found)))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
                covered, out = np.cumsum(change[:-1]) > 0, []
                for name, missing, end, size in zip(c.keys.tolist(), row.missing, c.ends, c.lengths):
                    own = covered[end - size : end]
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                    out.append((None if missing else str(name), edges.tolist(), c.text[end - size : end][~own].tobytes()))
                yield pd.DataFrame(out, columns=["key", "spans", "kept"])

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).cast("binary").alias("text"))
    held = stored(rows.mapInPandas(chunks, "chunk long, marks array<long>, times array<long>, keys binary, missing array<boolean>, lengths binary, text binary"), folder)
    common = held.select(F.explode(F.arrays_zip("marks", "times")).alias("a")).groupBy("a.marks").agg(F.sum("a.times").alias("n"))
    frequent = common.where(F.col("n") > _FREQUENT).select("marks").toPandas()["marks"].to_numpy(np.int64)
    held = held.drop("marks", "times")
    # At least one bucket for every four chunks, so that buckets do not grow with the input.
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), held.count() // 4)
    offered = held.mapInPandas(offer, "bucket int, chunk long, marks binary").groupBy("bucket")
    shared = offered.applyInPandas(meet, "chunk long, bucket int, shared binary").groupBy("chunk").agg(F.collect_list(F.struct("bucket", "shared")).alias("shared"))
    sent = held.join(shared, "chunk", "left").mapInPandas(
        send, "bucket int, chunk long, near binary, sizes binary, anchors binary, least long, owners binary, places binary"
    )
    found = sent.groupBy("bucket").applyInPandas(compare, "chunk long, bucket int, near binary, place binary")
    answers = found.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "near", "place")).alias("answers"))
    kept = held.join(answers, "chunk", "left").mapInPandas(remove, "key string, spans array<array<long>>, kept binary")
    return kept.select(F.col("key").cast(docs.select(F.col(key)).schema[0].dataType).alias(key), "spans", "kept")
