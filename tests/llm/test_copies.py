import hashlib
import random
import re
from collections import defaultdict

import pytest

from meterlake.llm import copies
from meterlake.llm.copies import find_copies, remove_copies


def expected(rows):
    """By comparing all texts on one machine; rows of one key and text count as one."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key is None, key or 0))
    out = []
    for text, members in groups.items():
        best = min(members)
        keep = None if best[1] else best[2]
        for i, (_, missing, key) in enumerate(sorted(members)):
            out.append((None if missing else key, keep, len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def result(found):
    return sorted((tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


@pytest.mark.parametrize("n", [0, 1, 400])
@pytest.mark.parametrize("most_bytes", [1, 1 << 20])
def test_groups_are_those_of_all_comparisons(spark, n, most_bytes):
    pick = random.Random(n)
    texts = [None, "", " \t\r\n", " ", "a b", "ab ", "é x", "x" * 100_000, " ".join("x" * 100_000)]
    texts += ["".join(pick.choice("ab \n") for _ in range(pick.randrange(9))) for _ in range(60)] + [f"only {i}" for i in range(80)]
    rows = [(pick.choice([i, i, None, 7]), pick.choice(texts) if pick.random() < 0.7 else "common text") for i in range(n)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, hash string, size int")
    assert result(find_copies(docs, most_bytes=most_bytes)) == expected(rows)


def test_rows_without_copies_are_not_grouped(spark, monkeypatch):
    grouped = []
    write = copies.stored
    monkeypatch.setattr(copies, "stored", lambda table, path: grouped.append(write(table, path)) or grouped[-1])
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(if(id % 100 = 0, 0, id) as string) as text")
    assert find_copies(docs).where("kept").count() == 19_801
    assert grouped[-1].count() < 1000


def test_remaining_documents_keep_their_columns(spark):
    rows = [(1, "a b", 5), (2, "ab", 6), (3, "a  b", 7), (4, None, 8), (5, " ", None), (None, "ab", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert sorted(map(tuple, remove_copies(docs).collect()), key=str) == sorted([rows[2], rows[4], rows[5]], key=str)
