"""Finding texts that are equal but for white space.

Most texts of a corpus occur once, and those should not have to meet any others.
So two passes with a bitmap each look for hashes that may occur twice. In a pass
every hash falls into one of many cells, and the bitmap marks the cells that got
more than one row. A row whose cell is unmarked in either pass has no copy and
goes straight to the result; only the others are shuffled by their hash and
grouped. False marks cost a little more shuffling and change no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

#: Bits in one row of a bitmap table, as Spark's bitmap functions cut them.
_BLOCK = 32768
#: Groups with more than this share of all rows are joined apart; there can be only 1000.
_LARGE_SHARE = 0.001


def _marked(rows: DataFrame, seed: int, cells: int, name: str) -> DataFrame:
    """``rows`` with ``name``: whether the hash's cell has more than one row.

    The bitmap is broadcast. It has at most ``cells`` bits."""
    cell = F.pmod(F.xxhash64("hash", F.lit(seed)), F.lit(cells)) + 1
    shared = rows.groupBy(cell.alias("cell")).count().where("count > 1")
    bits = shared.groupBy(F.bitmap_bucket_number("cell").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    at = F.bitmap_bit_position(cell).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("block", F.bitmap_bucket_number(cell)).join(F.broadcast(bits), "block", "left")
    return found.withColumn(name, F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop("block", "bits")


def normalised(text: str) -> Column:
    """The text without spaces, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", most_bytes: int = 1 << 28) -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (the key of the row that stays
    of its group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.

    Of equal texts, the one with the most characters stays, then the smallest
    key; a null key comes last, and of rows that repeat a key and its text any
    one stays. All white space, empty and null texts are equal. A bitmap takes
    one byte per document, but no more than ``most_bytes``: on a larger corpus
    it tells fewer rows apart, so more of them are shuffled. Other columns of
    ``docs`` may have any name.
    """
    rows = docs.select(F.col(key).alias("id"), F.unhex(F.sha2(normalised(text), 256)).alias("hash"), F.coalesce(F.length(text), F.lit(0)).alias("chars"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), new_work_dir(docs.sparkSession, "copies"))
    count = rows.count()
    cells = _BLOCK * max(1, min(8 * most_bytes, 8 * count) // _BLOCK)

    once = _marked(rows, 1, cells, "first")
    twice = _marked(once.where("first"), 2, cells, "second")
    alone = once.where("not first").drop("first").union(twice.where("not second").drop("first", "second"))
    maybe = twice.where("second").drop("first", "second")

    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row")).alias("best")
    groups = maybe.groupBy("hash").agg(F.count("*").alias("size"), best).select("hash", "size", F.col("best.id").alias("keep"), F.col("best.row").alias("stays"))
    groups = stored(groups, new_work_dir(docs.sparkSession, "copies"))
    near = maybe.join(F.broadcast(groups.where(F.col("size") > _LARGE_SHARE * count)), "hash", "left")
    far = near.where("size is null").select(rows.columns).join(groups, "hash")
    copied = near.where("size is not null").unionByName(far)
    every = copied.unionByName(alone.select("*", F.lit(1).cast("long").alias("size"), F.col("id").alias("keep"), F.col("row").alias("stays")))
    return every.select(
        F.col("id").alias(key),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("stays")).alias("kept"),
        F.lower(F.hex("hash")).alias("text_sha256"),
    )


def remove_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``find_copies`` drops. Rows without a key,
    and rows that repeat the key of one that stays, can't be told apart and stay."""
    found = find_copies(docs, key, text)
    dropped = found.where(F.col(key) != F.col("keep_id")).select(F.col(key).alias("_dropped"), "text_sha256").distinct()
    same = (F.col(key) == F.col("_dropped")) & (F.sha2(normalised(text), 256) == F.col("text_sha256"))
    return docs.join(dropped, same, "left_anti")
