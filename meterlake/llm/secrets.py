"""Finding secrets in texts.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Random strings that no pattern describes betray
themselves by token efficiency: a byte-pair vocabulary needs many tokens for
few characters where nothing recurs. Known digests and identifiers look random
too and are excluded.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from itertools import accumulate

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's makers split text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Random strings have at least so many characters.
_LEAST = 20
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{_LEAST},}}")
#: Digests by their usual lengths in hexadecimal (MD5, SHA-1, SHA-2), and UUIDs.
_KNOWN = re.compile(r"(?<![0-9a-z])(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![0-9a-z])", re.I | re.A)

KINDS = ("assign", "access", "hex", "random")
_encodings: dict[str, tiktoken.Encoding] = {}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a ``.tiktoken`` rank file; read once a process."""
    if path not in _encodings:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        _encodings[path] = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, by start, then kind."""
    found, lower = [], text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_stretches(run: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int]]:
    """(start, end) of the stretches of 20 or more characters, a letter among
    them, with fewer than ``chars_per_token`` characters a token.

    A run of both letters and digits that is so as a whole is one stretch.
    Elsewhere only tokens of letters or digits count, as the short tokens between
    joined words say nothing, and a stretch reaches to the next of those."""
    sizes = [len(encoding.decode_single_token_bytes(t)) for t in encoding.encode_ordinary(run)]
    if len(run) < chars_per_token * len(sizes) and any(map(str.isdigit, run)) and any(map(str.isalpha, run)):
        return [(0, len(run))]
    ends = [0, *accumulate(sizes)]
    joint = [not run[end - 1].isalnum() for end in ends[1:]]
    gains = [0.0, *accumulate(0.0 if j else chars_per_token - n for j, n in zip(joint, sizes))]
    found, parts = [], [(0, len(sizes))]
    while parts:
        low, high = parts.pop()
        best, start, lowest, first, last = 1e-9, low, None, None, None
        for end in range(low, high + 1):
            while ends[end] - ends[start] >= _LEAST:
                if lowest is None or gains[start] <= gains[lowest]:
                    lowest = start
                start += 1
            if lowest is not None and gains[end] - gains[lowest] > best:
                best, first, last = gains[end] - gains[lowest], lowest, end
        if first is None:
            continue
        while first > low and not joint[first] and not joint[first - 1]:
            first -= 1
        while last < high and not joint[last - 1] and not joint[last]:
            last += 1
        if any(map(str.isalpha, run[ends[first] : ends[last]])):
            found.append((ends[first], ends[last]))
        parts += [(low, first), (last, high)]
    return sorted(found)


def random_spans(text: str, taken, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, int]]:
    """Random stretches of the runs of key characters, apart from known digests
    and identifiers and from spans that a pattern has found."""
    found = []
    for m in _RUN.finditer(text):
        known = [k.span() for k in _KNOWN.finditer(text, *m.span())]
        start = m.start()
        for a, b in sorted([*known, *((a, b) for a, _, b in taken if a < m.end() and m.start() < b), (m.end(), m.end())]):
            if a - start >= _LEAST:
                found += [(start + i, 3, start + j) for i, j in random_stretches(text[start:a], encoding, chars_per_token)]
            start = max(start, b)
    return found


def _written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", chars_per_token: float = 1.9) -> DataFrame:
    """Per row of ``docs``: its key, the number of spans of each pattern
    (n_assign, n_access, n_hex), the SHA-256 of those spans written as
    ``kind:start:end`` (base_sha256), and all spans written likewise, those of
    random strings included (spans, n_random).

    Positions count characters of the whole text, ends excluded. A null text is
    an empty one. ``vocabulary`` is a ``.tiktoken`` rank file on every machine.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
    def scan(texts: pd.Series) -> pd.DataFrame:
        encoding, rows = load_encoding(vocabulary), []
        for value in texts:
            value = value or ""
            base = pattern_spans(value)
            extra = random_spans(value, base, encoding, chars_per_token)
            kinds = [kind for _, kind, _ in base]
            rows.append((*map(kinds.count, range(3)), hashlib.sha256(_written(base).encode()).hexdigest(), _written(sorted(base + extra)), len(extra)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return docs.select(F.col(key), scan(text).alias("_found")).select(F.col(key), "_found.*")
