"""Token counts of a unigram vocabulary by dynamic programming over a trie.

The best way to cut a word into vocabulary pieces is found from left to right:
the best score of a prefix depends only on shorter prefixes. Words that share a
prefix therefore share its scores. The distinct words of a batch, in sorted
order, are their trie read depth first, so keeping the scores along the current
branch computes each node of the trie once.
"""

from __future__ import annotations

import math
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_START = "▁"
_WORDS_KEPT = 400_000
_vocabularies: dict[str, dict[str, float]] = {}


def load_pieces(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece model; read once a
    process. Pieces are stored from frequent to rare without probabilities, so
    these follow Zipf's law: that of the piece of rank r is proportional to 1/r."""
    if path not in _vocabularies:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
        _vocabularies[path] = {piece: -math.log(r) - total for r, piece in enumerate(plain, 1)}
    return _vocabularies[path]


def count_pieces(words, pieces: dict[str, float]) -> dict[str, int]:
    """The number of pieces in the most probable cut of every word.

    Equal scores go to the cut with the longer last piece. A character that no
    piece covers costs one token for each of its UTF-8 bytes."""
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    branch, score, tokens = "", [0.0], [0]
    for word in sorted(words):
        same = 0
        for a, b in zip(branch, word):
            if a != b:
                break
            same += 1
        del score[same + 1 :], tokens[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            spare = len(word[end - 1].encode())
            best, number = score[end - 1] + spare * unknown, tokens[end - 1] + spare
            for start in range(max(0, end - longest), end):
                value = pieces.get(word[start:end])
                if value is not None and score[start] + value > best:
                    best, number = score[start] + value, tokens[start] + 1
            score.append(best)
            tokens.append(number)
        counts[word], branch = tokens[-1], word
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_words`` and ``n_tokens`` of its whole
    text. A null text or one of white space only has neither.

    ``vocabulary`` is a SentencePiece model file on every machine. Nothing is
    shuffled: each task counts the distinct words of its own rows."""

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces, known, rows = load_pieces(vocabulary), {}, []
        values = [value or "" for value in texts]
        for i in range(0, len(values), 1000):
            split = [value.split() for value in values[i : i + 1000]]
            if len(known) > _WORDS_KEPT:
                known.clear()
            new = set(chain.from_iterable(split)).difference(known)
            known.update((word[1:], n) for word, n in count_pieces((_WORD_START + word for word in new), pieces).items())
            rows += [(len(words), sum(map(known.__getitem__, words))) for words in split]
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select(F.col(key), count(text).alias("_found")).select(F.col(key), "_found.*")
