import hashlib
import math
import random
import re
import zlib

import pytest

from meterlake.llm.resampling import last_of_first, rank_by_target


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, longest, buckets, percent, least):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [x for _, x in rows]), (t, target)):
        for text in texts:
            for run in features(text, longest)[1]:
                counts[bucket(run)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    scored = []
    for key, text in rows:
        words, runs = features(text, longest)
        weight = sum(gain[bucket(run)] for run in runs)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= least))
    able = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = [(*r[:4], i) for i, r in enumerate(able[: len(able) * percent // 100], 1)]
    left = able[len(drawn) :] + [r for r in scored if not r[4]]
    return sorted(drawn + [(*r[:4], None) for r in left], key=str)


@pytest.mark.parametrize("n, longest, percent", [(0, 1, 10), (1, 1, 100), (300, 1, 10), (300, 3, 40)])
def test_draws_match_a_sort_of_all_scores(spark, n, longest, percent):
    pick = random.Random(n + longest)
    words = ["The", "cat", "DOG", "été", "É1", "x" * 60, "日本", "a-b", "won't", "\x00q", "42"]

    def text():
        return "".join(pick.choice(words) + pick.choice(" \n,\t") for _ in range(pick.randrange(30)))

    rows = [(i * 3 - 50, pick.choice([None, "", text(), text(), text()])) for i in range(n)]
    rows += [(rows[9][0], rows[9][1]), (None, text() + "a b c d e f")] if n > 9 else []
    target = [None, "", "the CAT, the cat", "été 日本 cat"]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, score int, _row int").repartition(3)
    found = rank_by_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest_run=longest, percent=percent, buckets=97, least_words=5)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target, longest, 97, percent, 5)


def test_without_a_target_nothing_fails(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    assert rank_by_target(docs, docs.limit(0), least_words=1, percent=50).where("rank = 1").count() == 1


@pytest.mark.parametrize("spread", [1, 5, 10**15])
def test_counting_finds_the_row_that_a_sort_finds(spark, spread):
    pick = random.Random(spread)
    rows = sorted((pick.randrange(-spread, spread), pick.randrange(3), i) for i in range(200))
    table = spark.createDataFrame(rows, "a long, b long, c long")
    for wanted in (1, 77, 200):
        assert tuple(last_of_first(table, ["a", "b", "c"], wanted)) == rows[wanted - 1]
