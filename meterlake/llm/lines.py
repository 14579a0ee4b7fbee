"""Removing repeated lines by an exact set-similarity join.

A line is the set of its runs of five neighbouring words (a shorter line is one
run), or of its single words if asked for. Runs are ordered from rare to common, so two similar lines share a run
among the first few of each; only those are joined. Length and position rule
out most remaining pairs before the whole sets are compared. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

_RARITY_BUCKETS = 1 << 16


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line that has a word: its place (missing key, key, checksum
    of the text, line number), which orders lines, and its text."""
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null")
    # The checksum comes first: beside ``posexplode`` it would be computed for every line.
    rows = rows.select("k", F.xxhash64("t").alias("mark"), F.split("t", "\n").alias("lines"))
    lines = rows.select("k", "mark", F.posexplode("lines").alias("n", "line"))
    return lines.where("trim(line) <> ''").select(F.struct(F.col("k").isNull().alias("missing"), "k", "mark", "n").alias("at"), "line")


def _lines_at(docs: DataFrame, key: str, text: str, at: DataFrame) -> DataFrame:
    """The lines (at, line) at the given distinct places. Documents are joined whole,
    and only the lines asked for become rows."""
    wanted = at.groupBy(F.col("at.missing").alias("missing"), F.col("at.k").alias("same"), F.col("at.mark").alias("mark")).agg(F.sort_array(F.collect_list("at.n")).alias("ns"))
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null")
    rows = rows.withColumn("own", F.xxhash64("t")).join(wanted, F.col("k").eqNullSafe(F.col("same")) & (F.col("own") == F.col("mark")))
    lines = F.filter(F.split("t", "\n"), lambda line, n: F.array_contains("ns", n))
    found = rows.select("missing", "k", "mark", F.inline(F.arrays_zip(F.col("ns").alias("n"), lines.alias("line"))))
    return found.select(F.struct("missing", "k", "mark", "n").alias("at"), "line")


def _run_at(words: int) -> str:
    """The hash of the run of array ``w`` that starts at place ``i``; places past
    the end are null, which leaves a hash as it is."""
    return f"xxhash64({', '.join(['get(w, i)', *(f'get(w, i + {j})' for j in range(1, words))])})"


def _run_places(words: int) -> str:
    return f"sequence(0, greatest(size(w) - {words}, 0))"


def _runs(words: int) -> Column:
    """The distinct hashes of ``words`` neighbouring words of column ``line``."""
    return F.expr(f"array_distinct(transform(array(split(line, ' ')), w -> transform({_run_places(words)}, i -> {_run_at(words)}))[0])")


def _summary() -> Column:
    """Four times 64 bits, of which each of ``runs`` flips one, so two sets differ
    in at least as many runs as bits."""
    return F.struct(*(F.expr(f"aggregate(runs, 0L, (bits, run) -> bits ^ if((run >> 6 & 3) = {i}, shiftleft(1L, cast(run & 63 as int)), 0L))").alias(f"bits{i}") for i in range(4)))


def _rarity(lines: DataFrame, words: int) -> Column:
    """By hash bucket: the number of binary digits of the count of its runs in
    all lines. The counts are a table of fixed size."""
    places = F.explode(F.expr(_run_places(words))).alias("i")
    runs = lines.select(F.split("line", " ").alias("w")).select("w", places).select(F.expr(_run_at(words)).alias("r"))
    bucket = F.pmod("r", F.lit(_RARITY_BUCKETS)).cast("int").alias("b")
    counts = {row.b: row.n for row in runs.groupBy(bucket).agg(F.count("r").alias("n")).collect()}
    classes = ",".join(str(counts.get(b, 0).bit_length()) for b in range(_RARITY_BUCKETS))
    return F.split(F.lit(classes), ",").cast("array<bigint>")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, words_per_run: int = 5) -> DataFrame:
    """Rows (key, mark, removed): the numbers, from 0, of the lines to remove from
    each document that has any; ``mark`` is the XXH64 of its text.

    A line goes if an earlier line, by key, then line number, is equal or has at
    least ``similarity`` of their common and separate word runs in common
    (Jaccard). Lines without words stay, and null texts have no lines. Rows without a key come last; rows that
    repeat key and text count as one document. With runs of one word, a changed word
    costs a short line little, but far more lines have to be compared.

    Equal lines are joined once. Among lines that share a run, each is compared
    with the earliest and the one before it first; only lines which that does not
    remove are compared with all others, so groups of many similar lines are not paired out.
    """
    lines = _lines(docs, key, text)
    folder, digest = new_work_dir(docs.sparkSession, "lines"), F.unhex(F.md5("line")).alias("digest")

    def kept(table: DataFrame, name: str) -> DataFrame:
        return stored(table, f"{folder}/{name}")

    rarity = _rarity(lines, words_per_run)
    # A run is named by its rarity class and 56 bits of its hash, so that numbers sort from rare to common.
    # Every bucket has a class; saying so lets Spark sort plain numbers.
    named = F.transform("runs", lambda r: F.coalesce(F.shiftleft(F.get(rarity, r.bitwiseAND(F.lit(_RARITY_BUCKETS - 1)).cast("int")), 56).bitwiseOR(F.shiftrightunsigned(r, 8)), F.lit(0).cast("long")))
    few = F.size("runs") - F.ceil(F.size("runs") * similarity - 1e-9).cast("int") + 1
    rows = lines.select("at", digest, _runs(words_per_run).alias("runs")).select("digest", F.struct("at", F.size("runs").alias("size"), F.slice(F.sort_array(named), 1, few).alias("rare")).alias("line"))
    first = rows.groupBy("digest").agg(F.min("line").alias("line")).select("line.*")
    by_run = Window.partitionBy("run").orderBy("own")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = first.select(F.posexplode("rare").alias("place", "run"), "at", "size").select("run", F.struct("at", "size", "place").alias("own"))
    shared = shared.withColumns({"earliest": F.first("own").over(so_far), "previous": F.lag("own").over(by_run), "next": F.lead("run").over(by_run)})
    shared = kept(shared.where("previous is not null or next is not null").drop("next"), "shared")
    found = _lines_at(docs, key, text, shared.select("own.at").distinct())
    sets = kept(found.select("at", digest, _runs(words_per_run).alias("runs")).withColumn("wide", _summary()), "sets")

    def similar(pairs: DataFrame) -> DataFrame:
        """Later lines (at, digest) of the pairs (earlier, at) that are similar enough."""
        both = pairs.distinct().join(sets.drop("wide"), "at").join(sets.select(F.col("at").alias("earlier"), F.col("runs").alias("others")), "earlier")
        common = F.size(F.array_intersect("runs", "others"))
        return both.where(common >= similarity * (F.size("runs") + F.size("others") - common) - 1e-9).select("at", "digest").distinct()

    def possible(other: str) -> Column:
        """Whether line ``other`` is earlier than ``own`` and lengths and the places
        of the run leave room for enough common runs. The run counts as the first
        common one: similar lines pass there, and rarely again."""
        size, size_e, place, place_e = (F.col(f"{line}.{c}") for c in ("size", "place") for line in ("own", other))
        return (
            (F.col(f"{other}.at") < F.col("own.at"))
            & (F.least(size, size_e) >= similarity * F.greatest(size, size_e) - 1e-9)
            & (F.least(size - place, size_e - place_e) >= (size + size_e) * (similarity / (1 + similarity)) - 1e-9)
        )

    def without(near: DataFrame) -> DataFrame:
        return shared.join(near, F.col("own.at") == near["at"], "left_anti")

    near = kept(similar(shared.where(possible("earliest")).select(F.col("earliest.at").alias("earlier"), "own.at")), "near_earliest")
    near = near.union(kept(similar(without(near).where(possible("previous")).select(F.col("previous.at").alias("earlier"), "own.at")), "near_previous"))
    # Only this join may make many rows, so it compares summaries of the lines too.
    wide = sets.select("at", "wide")
    others = shared.select("run", "own").join(wide, F.col("own.at") == wide["at"]).select(F.col("run").alias("same"), F.col("own").alias("other"), F.col("wide").alias("other_wide"))
    left = without(near).join(wide, F.col("own.at") == wide["at"]).drop("at")
    compared = (F.col("other.at") == F.col("earliest.at")) | (F.col("other.at") == F.col("previous.at"))
    differing = sum(F.bit_count(F.col(f"wide.bits{i}").bitwiseXOR(F.col(f"other_wide.bits{i}"))) for i in range(4))
    close = differing <= (F.col("own.size") + F.col("other.size")) * ((1 - similarity) / (1 + similarity)) + 2e-9
    pairs = left.join(others, (F.col("run") == F.col("same")) & ~compared & possible("other") & close)
    near = near.union(kept(similar(pairs.select(F.col("other.at").alias("earlier"), "own.at")), "near_others"))

    # Of equal lines the first stays, unless a row without a place goes before it: that of a similar line.
    places = lines.select("at", digest).unionByName(near.select(F.lit(None).cast(lines.schema["at"].dataType).alias("at"), "digest"))
    gone = places.withColumn("before", F.rank().over(Window.partitionBy("digest").orderBy(F.col("at").asc_nulls_first()))).where("at is not null and before > 1")
    return gone.groupBy(F.col("at.k").alias(key), F.col("at.mark").alias("mark")).agg(F.sort_array(F.collect_set("at.n")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, words_per_run: int = 5) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` names taken out of ``text``
    and listed in a new last column ``removed_lines`` (empty if there are none).
    Null texts stay null; other columns may have any name."""
    found = repeated_lines(docs, key, text, similarity, words_per_run).select(F.col(key).alias("k"), "mark", "removed")
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "removed_lines")).alias("row"))
    own, old = F.col("row").getField(key), F.col("row").getField(text)
    rows = row.join(found, own.eqNullSafe(F.col("k")) & (F.xxhash64(old) == F.col("mark")), "left")
    left = F.array_join(F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    fields = {c: F.col("row").getField(c) for c in docs.columns if c != "removed_lines"}
    fields[text] = F.when(F.col("removed").isNull(), old).otherwise(left)
    return rows.select(*(value.alias(c) for c, value in fields.items()), F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))
