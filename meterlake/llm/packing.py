"""Packing documents into fixed-length token sequences along a Hilbert curve.

Every document becomes a hashed vector of token shares, projected to three
dimensions. Sorting by position on a Hilbert curve through that cube puts
documents with similar tokens next to each other, and sequences are cut from
the sorted stream, so that neighbours share sequences and only the last
sequence of each partition may need padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm.secrets import load_encoding
from meterlake.llm.storage import stored
from meterlake.session import new_work_dir

_HASHED, _AXES, _AXIS_BITS = 1024, 3, 10
_PIECES_KEPT = 400_000
#: White space of this length goes to the tokenizer itself; the fast encoder fails on a few times as much.
_LONG_SPACE = 50_000
_long_space = re.compile(rf"\s{{{_LONG_SPACE}}}")
_known_pieces: dict[str, PieceIds] = {}


def added_tokens(path: str) -> dict[str, int]:
    """The ids of the tokens that a tokenizer's JSON file adds to its vocabulary.
    They are found in the text as they stand, before anything else is cut."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    return {token["content"]: token["id"] for token in added}


class PieceIds(dict):
    """The 16-bit ids of `` piece`` (with its space) by piece, as bytes.

    Byte-pair merges never cross a space that is followed by another character,
    so the pieces between such spaces can be encoded once each and reused. A
    piece that starts with white space follows another rule: KeyError. Texts are
    cut at the tokenizer's added tokens first."""

    def __init__(self, encoding: tiktoken.Encoding, tokenizer_path: str):
        super().__init__()
        self.encoding, self.tokenizer_path = encoding, tokenizer_path
        added = added_tokens(tokenizer_path)
        self.added = {token: np.array([number], "<u2").tobytes() for token, number in added.items()}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.tokenizer_path)

    def encode(self, text: str) -> bytes:
        if len(text) >= _LONG_SPACE and _long_space.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise KeyError(piece)
        if len(self) >= _PIECES_KEPT:
            self.clear()
        self[piece] = ids = self.encode(" " + piece)
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of the whole text."""
        if any(token in text for token in self.added):
            return b"".join(self.added[part] if i % 2 else self.of_part(part) for i, part in enumerate(self.cuts.split(text)))
        return self.of_part(text)

    def of_part(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        first, *pieces = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, pieces))
        except KeyError:
            return self.encode(text)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions of integer points (one row each, ``bits`` bits an axis) on the
    Hilbert curve: axes are exchanged or mirrored from the highest bit down,
    then Gray-decoded, and their bits interleaved."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned, q = np.zeros_like(x[0]), top
    while q > 1:
        turned ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turned
    keys = np.zeros_like(turned)
    for bit in reversed(range(bits)):
        for axis in x:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def curve_points(documents: list[np.ndarray]) -> np.ndarray:
    """Each document's token shares, hashed to a vector and projected to the cube."""
    directions = np.random.default_rng(7).standard_normal((_HASHED, _AXES))
    shares = np.array([np.bincount(ids % _HASHED, minlength=_HASHED) / len(ids) for ids in documents]).reshape(-1, _HASHED)
    places = shares @ directions / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1e-9)
    return np.clip((0.5 + np.arctan(places) / np.pi) * (1 << _AXIS_BITS), 0, (1 << _AXIS_BITS) - 1).astype(int)


def encode_documents(docs: DataFrame, vocabulary: str, key: str, text: str, end: int) -> DataFrame:
    """Rows (id, curve, mark, ids): a document's key, its place on the curve, a
    checksum and its 16-bit token ids, closed by the id ``end``."""

    @F.pandas_udf("curve long, mark long, ids binary")
    def encode(texts: pd.Series) -> pd.DataFrame:
        if vocabulary not in _known_pieces:
            _known_pieces[vocabulary] = PieceIds(load_encoding(vocabulary), os.path.splitext(vocabulary)[0] + ".json")
        pieces, close = _known_pieces[vocabulary], np.array([end], "<u2").tobytes()
        rows = [pieces.of_text(value or "") + close for value in texts]
        curve = [hilbert_keys(curve_points([np.frombuffer(r, "<u2") for r in rows[i : i + 512]]), _AXIS_BITS) for i in range(0, len(rows), 512)]
        return pd.DataFrame({"curve": np.concatenate([*curve, np.zeros(0, np.int64)]), "mark": pd.Series(map(zlib.crc32, rows), dtype="int64"), "ids": rows})

    return docs.select(F.col(key).alias("id"), encode(text).alias("_e")).select("id", "_e.*")


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = 1024, end: int = 0) -> DataFrame:
    """One row per piece of a document: its key, ``start`` (ids of the document
    before the piece), ``length``, ``ids_crc32`` (of its little-endian 32-bit
    ids), ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and
    ``ids`` themselves.

    ``vocabulary`` is a ``.tiktoken`` rank file of at most 65,536 ids on every
    machine, beside the tokenizer's ``.json`` file of the same name, which lists
    added tokens such as ``<|endoftext|>``. A null text is an empty one, which still has its closing id. The
    encoded documents are written to the shared checkpoint folder once; sorting
    them by range reads that table, and copies, which share a place on the
    curve, are spread by key.
    """
    encoded = stored(encode_documents(docs, vocabulary, key, text, end), new_work_dir(docs.sparkSession, "packing"))

    def cut(batches):
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            rows = []
            for name, raw in zip(batch["id"], batch["ids"]):
                ids, start = np.frombuffer(raw, "<u2"), 0
                while start < len(ids):
                    piece = ids[start : start + length - filled].astype("<u4").tobytes()
                    size = len(piece) // 4
                    rows.append((name, start, size, zlib.crc32(piece), len(ids), sequence, filled, piece))
                    start, filled = start + size, filled + size
                    if filled == length:
                        sequence, filled = sequence + 1, 0
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    ordered = encoded.repartitionByRange("curve", "id", "mark").sortWithinPartitions("curve", "id", "mark")
    pieces = ordered.select(F.col("id").cast("string"), "ids").mapInPandas(cut, "id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces.select(F.col("id").cast(docs.select(F.col(key)).schema[0].dataType).alias(key), *pieces.columns[1:])
