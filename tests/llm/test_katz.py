import collections
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import katz
from meterlake.llm.arrays import expand
from meterlake.llm.katz import discounts, score_texts


def expected(rows):
    """The model written out with dictionaries; checks that histories sum to one."""
    texts = [(k, k is not None and zlib.crc32(str(k).encode()) % 7 != 2, (t or "").encode().lower().split() + [b"\n"]) for k, t in rows]
    words, pairs = collections.Counter(), collections.Counter()
    for _, learn, text in texts:
        words.update(text if learn else ())
    total = sum(words.values())

    def known(word):
        return word if words[word] else None

    for _, learn, text in texts:
        for before, word in zip([b"\n", *text], text if learn else ()):
            pairs[known(before), word] += 1
    factor, pair_factor = (discounts([sum(n == r for n in c.values()) for r in range(1, 7)]) for c in (words, pairs))
    chance = {w: factor[min(c, 6)] * c / total for w, c in words.items()}
    if sum(chance.values()) >= 1 - 1e-12:
        chance = {w: c / (total + 1) for w, c in words.items()}
    chance[None] = 1 - sum(chance.values())
    after = collections.defaultdict(dict)
    for (before, word), c in pairs.items():
        after[before][word] = c

    def probability(before, word):
        seen = after.get(before)
        if not seen:
            return chance[word]
        n = sum(seen.values())
        kept = {w: pair_factor[min(c, 6)] * c / n for w, c in seen.items()}
        if sum(kept.values()) >= 1 - 1e-12:
            kept = {w: c / (n + 1) for w, c in seen.items()}
        return kept[word] if word in kept else (1 - sum(kept.values())) / (1 - sum(chance[w] for w in seen)) * chance[word]

    for before in [*list(after)[:20], None]:
        assert sum(probability(before, w) for w in chance) == pytest.approx(1)
    return {
        k: (
            len(text), sum(words[w] > 0 for w in text), total,
            sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in text),
            sum(math.log10(probability(known(a), known(b))) for a, b in zip([b"\n", *text], text)),
        )
        for k, _, text in texts
    }


@pytest.mark.parametrize("n", [0, 1, 3, 60, 400])
def test_scores_match_a_model_of_dictionaries(spark, n):
    pick = random.Random(n)
    vocabulary = "the The of a b c d e f g h i j k".split()
    rows = [
        (i * 7 - 3 if i != 50 else None, None if pick.random() < 0.05 else " ".join(pick.choices(vocabulary + [str(pick.randrange(300)) for _ in range(6)], k=pick.randrange(40))))
        for i in range(n)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    found = {r[0]: tuple(r[1:]) for r in score_texts(docs, learn).collect()}
    want = expected(rows) if rows else {}
    assert found.keys() == want.keys()
    for k, values in want.items():
        np.testing.assert_allclose(found[k], values, rtol=1e-9)


def test_no_bucket_gathers_rare_words_or_grows_with_the_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(katz, "new_work_dir", lambda *_: str(tmp_path))
    # Each partition is a chunk of its own. Every held-out word is unseen.
    docs = spark.range(0, 400, 1, 100).selectExpr("id AS doc_id", "if(id % 2 = 0, concat_ws(' ', transform(sequence(1, 50), i -> concat('r', id, 'x', i))), concat_ws(' ', transform(sequence(1, 50), i -> concat('w', (id * i) % 97)))) AS text")
    assert score_texts(docs, F.col("doc_id") % 2 == 1).count() == 400
    pairs = spark.read.parquet(f"{tmp_path}/pairs").where("bucket IS NOT NULL").collect()
    assert all((expand(row.data[0]) > 0).all() for row in pairs)
    assert max(row.bucket for row in pairs) >= 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
