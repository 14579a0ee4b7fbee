"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two of its word boundaries and its parts are put in another
order, each behind a marker. All boundaries of a text are kept in a rank index:
straight lines that come within a fixed error of every boundary's offset, and
one byte per boundary for what the line is off by. A cut is then read from its
line and corrected exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_MOST_OFF = 127


def boundaries(text: str) -> np.ndarray:
    """The offsets, in characters, at which a text may be cut: its start, its end
    and everywhere but between two letters of A-Z."""
    letter = (np.frombuffer(text.encode("utf-32-le"), "<u4") | 32) - np.uint32(97) < 26
    return np.flatnonzero(np.concatenate([[True], ~(letter[:-1] & letter[1:]), [True]])) if text else np.zeros(1, np.int64)


class RankIndex:
    """A growing sequence of whole numbers by rank, in about a byte each.

    It starts with one line from the first number to the last. While a line is
    off by more than the error at any rank, it is cut in half."""

    def __init__(self, numbers: np.ndarray):
        self.starts, ranks = np.zeros(1, np.int64), np.arange(len(numbers))
        while True:
            ends = np.append(self.starts[1:], len(numbers)) - 1
            self.first = numbers[self.starts]
            self.slope = (numbers[ends] - self.first) / np.maximum(ends - self.starts, 1)
            off = numbers - self._line(np.repeat(np.arange(len(ends)), ends - self.starts + 1), ranks)
            poor = np.maximum.reduceat(np.abs(off), self.starts) > _MOST_OFF
            if not poor.any():
                break
            self.starts = np.sort(np.append(self.starts, (self.starts + ends + 1)[poor] // 2))
        self.off = off.astype(np.int8)

    def _line(self, line, rank):
        return self.first[line] + np.floor(self.slope[line] * (rank - self.starts[line])).astype(np.int64)

    def __getitem__(self, rank: int) -> int:
        line = np.searchsorted(self.starts, rank, "right") - 1
        return int(self._line(line, rank) + self.off[rank])


def rearrange_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """One row per document: ``key``, ``n`` (how many pieces the text could be cut
    into), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the new text.

    Cuts and form follow from ``seed`` and the key alone, so a repeated row gets
    the same ones; another seed gives other cuts, for another epoch. ``form``
    tells the order of the parts. It is 'plain' for the given share of documents,
    for empty and null texts and for those that hold a marker: these stay as they
    are, with null lengths. Other columns of ``docs`` may have any name.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = []
        for value, draw in zip(texts, draws):
            one, two, three, four = (int(draw[i : i + 8], 16) for i in (0, 8, 16, 24))
            index = RankIndex(boundaries(value))
            n = len(index.off) - 1
            if not value or three % 100 >= 100 - plain_percent or any(mark in value for mark in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((n, PLAIN, None, None, value))
                continue
            a, b = (index[rank] for rank in sorted((one % (n + 1), two % (n + 1))))
            prefix, suffix, middle = PREFIX + value[:a], SUFFIX + value[b:], MIDDLE + value[a:b]
            swap = four % 100 < suffix_first_percent
            rows.append((n, SUFFIX_FIRST if swap else PREFIX_FIRST, a, b - a, (suffix + prefix if swap else prefix + suffix) + middle))
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return docs.select(F.col(key), cut(F.coalesce(F.col(text), F.lit("")), draws).alias("_cut")).select(key, "_cut.*")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``rearrange_texts`` was given."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
