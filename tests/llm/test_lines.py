import collections
import random

import pytest

from meterlake.llm.lines import _lines, remove_repeated_lines, repeated_lines


def runs(line, size):
    words = line.split(" ")
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}


def expected(rows, size=5):
    lines = sorted((k is None, k or 0, i, line) for k, t in rows for i, line in enumerate((t or "").split("\n")) if line.strip(" "))
    sets, out = [runs(x[3], size) for x in lines], collections.defaultdict(list)
    for b, (missing, k, i, line) in enumerate(lines):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if lines[a][3] == line or common >= 0.8 * (len(sets[a]) + len(sets[b]) - common) - 1e-9:
                out[None if missing else k].append(i)
                break
    return dict(out)


@pytest.mark.parametrize("n, size", [(0, 5), (1, 5), (250, 5), (250, 1)])
def test_removed_lines_match_all_pairs(spark, n, size):
    pick = random.Random(n)
    patterns = [[pick.choice("abcdefgh") + str(pick.randrange(9)) for _ in range(pick.randrange(1, 50))] for _ in range(12)]

    def line():
        words = list(pick.choice(patterns))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
            words[pick.randrange(len(words))] = str(pick.randrange(50))
        return " ".join(words[: -2 if pick.random() < 0.3 else None])

    rows = [(i * 3 - 9 if i != 5 else None, None if pick.random() < 0.05 else "\n".join(line() for _ in range(pick.randrange(6)))) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows, size)
    assert {r.doc_id: r.removed for r in repeated_lines(docs, words_per_run=size).collect()} == want
    for r in remove_repeated_lines(docs, words_per_run=size).collect():
        text = dict(rows)[r.doc_id]
        gone = want.get(r.doc_id, [])
        assert r.removed_lines == gone
        assert r.text == (text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))


def test_other_columns_may_have_any_name(spark):
    names = ["_r", "_k", "_m", "k", "row", "removed", "mark", "a.b"]
    docs = spark.createDataFrame([(1, "one\ntwo", *names), (2, "two\nthree", *names), (3, None, *names)], ["doc_id", "text", *names])
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert sorted(map(tuple, found.collect())) == [(1, "one\ntwo", *names, []), (2, "three", *names, [0]), (3, None, *names, [])]


def test_texts_are_hashed_once_not_for_each_line(spark):
    plan = _lines(spark.createDataFrame([(1, "one\ntwo")], "doc_id long, text string"), "doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate posexplode")
    assert "xxhash64" not in above and "xxhash64" in below


def test_repeated_rows_count_as_one_document(spark):
    docs = spark.createDataFrame([(1, "one\ntwo"), (1, "one\ntwo"), (2, "two\nthree"), (None, "one"), (None, "one")], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in repeated_lines(docs).collect()} == {2: [0], None: [0]}


def test_texts_are_cut_into_lines_once_for_the_result(spark):
    found = repeated_lines(spark.createDataFrame([(1, "one\ntwo")], "doc_id long, text string"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate posexplode") == 1
