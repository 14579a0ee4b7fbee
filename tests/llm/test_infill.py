import hashlib
import re

import numpy as np
import pytest

from meterlake.llm.infill import RankIndex, boundaries, rearrange_texts, restored_text

TEXTS = [
    None, "", "a", " ", "don't stop, now\n", "été où", "日本 語 abc", "a <P> b", "<S", "x<M", "S> <P", "word " * 3000,
    "w" * 50_000 + " " * 50_000 + "ab " * 9000, "😀x😀", "same text", "same text",
]


def expected(key, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i * 8 : i * 8 + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return key, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 20:
        return key, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return key, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("seed", [1, 2])
def test_texts_are_cut_at_the_drawn_boundaries_and_come_back(spark, seed):
    rows = [(None if i == 37 else i, TEXTS[i % len(TEXTS)], "x") for i in range(6 * len(TEXTS))]
    found = rearrange_texts(spark.createDataFrame(rows, "doc_id long, text string, form string"), seed=seed)
    back = found.withColumn("back", restored_text(found.output, found.form)).collect()
    assert sorted((tuple(r)[:-1] for r in back), key=str) == sorted((expected(k, t, seed) for k, t, _ in rows), key=str)
    assert {(r.doc_id, r.back) for r in back} == {(k, t or "") for k, t, _ in rows}
    assert {r.form for r in back} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert rearrange_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("steps", [[1] * 500, [1, 900] * 300, [5000] + [1] * 700 + [100_000], []])
def test_every_rank_has_its_exact_number(steps):
    numbers = np.cumsum([0, *steps])
    index = RankIndex(numbers)
    assert [index[i] for i in range(len(numbers))] == numbers.tolist()


def test_an_even_text_needs_one_line():
    assert len(RankIndex(boundaries("word " * 3000)).starts) == 1
