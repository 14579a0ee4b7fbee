import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import substrings
from meterlake.llm.substrings import remove_repeats, sort_suffixes


@pytest.mark.parametrize("length", [24, 30, 50])
def test_suffixes_sort_as_python_sorts_them(length):
    pick = random.Random(length)
    for _ in range(30):
        base = bytes(pick.choices(b"ab\xff\x00", k=pick.choice([60, 300]))) * pick.choice([1, 3])
        text = np.frombuffer(base + bytes(pick.choices(b"ab", k=200)) + base, np.uint8)
        starts = np.array(pick.sample(range(len(text) - length), 40))
        order, group = sort_suffixes(text, starts, length)
        found = [text[a : a + length].tobytes() for a in starts[order]]
        assert found == sorted(found)
        assert [a == b for a, b in zip(found, found[1:])] == (np.diff(group) == 0).tolist()


def expected(rows, length=50):
    last, first, out = 2**63 - 1, {}, []
    rows = [(k, last if k is None else k, (t or "").encode()) for k, t in rows]
    for _, k, t in sorted(rows, key=lambda r: r[1]):
        for i in range(len(t) - length + 1):
            first.setdefault(t[i : i + length], k)
    for name, k, t in rows:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if first[t[i : i + length]] < k:
                covered[i : i + length] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2).tolist()
        out.append((name, spans, np.frombuffer(t, np.uint8)[~covered].tobytes()))
    return sorted(out, key=str)


@pytest.mark.parametrize("n", [0, 1, 150])
def test_removed_bytes_match_brute_force(spark, n):
    # Made-up texts with shared passages, runs of one letter, nulls and repeated keys.
    pick = random.Random(n)
    passages = [" ".join(pick.choices(["the", "of", "ab", "é", "xy z", "aaaa"], k=pick.randrange(5, 60))) for _ in range(8)] + ["a" * 70, "\n"]
    rows = [
        (pick.choice([None, i * 3 - 20, i]) if i % 9 == 0 else i * 2 + 1000, None if pick.random() < 0.05 else "".join(pick.choice(passages) if pick.random() < 0.6 else str(pick.random()) for _ in range(pick.randrange(6))))
        for i in range(n)
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(3)
    found = sorted(((r.doc_id, r.spans, bytes(r.kept)) for r in remove_repeats(docs).collect()), key=str)
    assert found == expected(rows)


def test_equal_neighbourhoods_are_compared_once(monkeypatch):
    # Made-up text: 200 copies of two passages that share their second half.
    pick, copies, sizes = random.Random(3), 200, []
    first, second, common = (bytes(pick.choices(b"abcdefgh", k=40)) for _ in range(3))
    owners = np.repeat(np.arange(copies // 2) + 5, 2)
    near, anchors = [(first + common, second + common)[i % 2] for i in range(copies)], np.full(copies, 50)

    def counted(text, starts, length):
        sizes.append(len(starts))
        return sort_suffixes(text, starts, length)

    monkeypatch.setattr(substrings, "sort_suffixes", counted)
    found = substrings.repeated_windows(np.frombuffer(b"".join(near), np.uint8), np.full(copies, 80), anchors, owners, 30)
    least = {}
    for owner, text in zip(owners, near):
        for place in range(51):
            least.setdefault(text[place : place + 30], owner)
    expected = [(i, place) for i, text in enumerate(near) for place in range(51) if least[text[place : place + 30]] < owners[i]]
    assert list(zip(*(x.tolist() for x in found))) == expected
    assert sizes == [2, 2 * 51]


def test_a_phrase_in_varying_surroundings_is_spread_over_buckets(spark, monkeypatch):
    # Made-up texts: one phrase between numbers, and some exact copies.
    pick = random.Random(6)
    rows = [(i, f"{pick.random():.17f} the phrase that all of them hold {pick.random():.17f}") for i in range(6000)]
    rows += [(7000 + i, rows[i * 50][1]) for i in range(100)]
    sizes, parent = {"marks": [], "sizes": []}, type(spark.range(1))
    group_by = parent.groupBy

    def watched(table, *columns):
        if columns == ("bucket",):
            name = next(c for c in sizes if c in table.columns)
            rows_of = group_by(table, "bucket").agg(F.collect_list(name).alias("all")).collect()
            sizes[name].extend(sum(map(len, map(substrings.expand, r["all"]))) for r in rows_of)
        return group_by(table, *columns)

    monkeypatch.setattr(parent, "groupBy", watched)
    found = sorted(((r.doc_id, r.spans, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()), key=str)
    assert found == expected(rows)
    # The anchors are spread, and hardly any surroundings need to be compared.
    assert max(sizes["marks"]) < sum(sizes["marks"]) / 8
    assert sum(sizes["sizes"]) < sum(sizes["marks"]) / 8
