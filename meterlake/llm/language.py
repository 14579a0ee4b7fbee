"""Language identification by hierarchical discrimination.

A text is first assigned to a language family, then one-versus-one linear
support vector machines separate the closely related languages within that
family. Texts are described by hashed counts of the one to three byte runs of
their letters, taken over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Languages (ISO 639-1) by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
FEATURES = 4096
_ROWS_AT_ONCE = 256
_PARTS = 64
_LETTERS_ONLY = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(128)) + bytes(range(128, 256))


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def text_features(texts) -> np.ndarray:
    """One row of unit length per text: square roots of hashed counts of the
    one to three byte runs of its lower-cased letters; other characters count
    as a space. The last column is a constant for the machines' offset."""
    out = np.zeros((len(texts), FEATURES + 1), np.float32)
    for row, text in zip(out, texts):
        raw = b" " + (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" "
        a = np.frombuffer(raw, np.uint8).astype(np.uint32)
        pairs = a[:-1] * np.uint32(257) + a[1:]
        triples = pairs[:-1] * np.uint32(263) + a[2:]
        codes = np.concatenate([a, pairs * np.uint32(2654435761) >> np.uint32(20), triples * np.uint32(2246822519) >> np.uint32(20)])
        counts = np.sqrt(np.bincount(codes, minlength=FEATURES))
        counts[32] = 0
        row[:FEATURES] = counts / max(np.linalg.norm(counts), 1e-9)
        row[FEATURES] = 0.3
    return out


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 40) -> np.ndarray:
    """Weights of a linear support vector machine (hinge loss), by dual
    coordinate descent in a fixed order; each class has the same total cost."""
    y = np.where(positive, 1.0, -1.0)
    limit = np.where(positive, cost / max(positive.mean(), 1e-9), cost / max(1 - positive.mean(), 1e-9)) / 2
    norm = np.maximum((x * x).sum(1), 1e-12)
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(x)):
            step = min(max(alpha[i] + (1 - y[i] * (x[i] @ w)) / norm[i], 0.0), limit[i]) - alpha[i]
            if step:
                alpha[i] += step
                w += (step * y[i]) * x[i]
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return w


@dataclass(frozen=True)
class Duel:
    """Machines for every pair of classes; the class that wins most duels wins."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray) -> Duel:
        classes = tuple(sorted(set(labels)))
        weights = [
            fit_machine(x[(labels == a) | (labels == b)], labels[(labels == a) | (labels == b)] == a)
            for a, b in combinations(classes, 2)
        ]
        return Duel(classes, np.array(weights, np.float32).reshape(len(weights), x.shape[1]))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class's position and its mean share in its duels. Equal
        numbers of wins are decided by that share, then by the class's name."""
        share = np.zeros((len(x), len(self.classes)))
        wins = np.zeros_like(share)
        if len(self.classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        odds = 1 / (1 + np.exp(np.clip(-3.0 * (x @ self.weights.T), -60, 60)))
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            share[:, a] += odds[:, k]
            share[:, b] += 1 - odds[:, k]
            wins[:, a] += odds[:, k] >= 0.5
            wins[:, b] += odds[:, k] < 0.5
        share /= len(self.classes) - 1
        best = np.argmax(wins + share / 2, axis=1)
        return best, share[np.arange(len(x)), best]


@dataclass(frozen=True)
class LanguageModel:
    families: Duel | None
    languages: dict[str, Duel]

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows = np.array([i for i, t in enumerate(texts) if has_letters(t)], int)
        if self.families is None or not len(rows):
            return names, scores
        x = text_features([texts[i] for i in rows])
        family, sure = self.families.decide(x)
        for k, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == k)
            if len(own):
                machines = self.languages[name]
                language, share = machines.decide(x[own])
                for i, j in zip(rows[own], language):
                    names[i] = machines.classes[j]
                scores[rows[own]] = sure[own] * share
        return names, scores


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows_per_language: int = 600) -> LanguageModel:
    """Learn from labelled rows.

    At most ``rows_per_language`` rows of each language are used, those whose
    ``key`` has the smallest hash: a bounded sample that does not depend on the
    order or the number of rows. Their texts are described where they lie; only
    these descriptions, of fixed size, are gathered. Rows without a text, letters, key or language
    teach nothing; without any usable row every text is undetermined.
    """
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("k is not null and t is not null and l is not null")
    chosen = rows.select("k", "l", F.xxhash64("k").alias("h"))
    # A language may hold most rows, so its first ones are found in parts before they meet.
    for part in (["l", F.pmod("h", F.lit(_PARTS))], ["l"]):
        chosen = chosen.withColumn("n", F.row_number().over(Window.partitionBy(*part).orderBy("h", "k"))).where(F.col("n") <= rows_per_language)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features([t])[0].tobytes() if has_letters(t) else None for t in texts], dtype=object)

    sample = rows.join(F.broadcast(chosen.select("k", "l")), ["k", "l"], "left_semi").orderBy("l", "k", "t").select("l", features("t").alias("x")).toPandas().dropna()
    if sample.empty:
        return LanguageModel(None, {})
    x, labels = np.stack([np.frombuffer(row, np.float32) for row in sample["x"]]), sample["l"].to_numpy(object)
    families = np.array([family_of.get(code, code) for code in labels], object)
    return LanguageModel(Duel.fit(x, families), {f: Duel.fit(x[families == f], labels[families == f]) for f in sorted(set(families))})


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letters is ``und`` with score 0. Columns of
    ``docs`` that already bear these two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        values, found, scores = list(texts), [], []
        for i in range(0, len(values), _ROWS_AT_ONCE):
            names, sure = shared.value.predict(values[i : i + _ROWS_AT_ONCE])
            found += names
            scores += sure.tolist()
        return pd.DataFrame({"lang_pred": pd.Series(found, dtype=object), "score": pd.Series(scores, dtype=float)})

    # Spark copies a deterministic function into every later filter on its result and calls each copy.
    once = predict.asNondeterministic()
    row = F.struct(*(F.col(f"`{c}`") for c in names))
    return docs.select(row.alias("row"), once(text).alias("found")).select("row.*", "found.*")
