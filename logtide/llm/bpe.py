"""Byte-pair encoding of whole texts, cut where no merge can reach across.

A pair of neighbouring bytes that stands inside no vocabulary token can
never be merged over, so a text may be cut there and its fragments encoded
on their own.  Cuts are made at such pairs before white space, where the
tokenizer's own word splitting also starts anew.  The ids of a text are
those of its fragments in order, however long the text is.

Fragments of Latin letters go to a fast encoder with the same merges; any
other fragment goes to the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .corpus import read_corpus

# A fragment ends at the first certain cut past this many bytes, whatever the length of the text.
FRAGMENT_BYTES = 64
# Documents handed on at a time.
DOCUMENTS = 256

# How the tokenizer's own pre-tokenizer splits a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# From this lead byte on, UTF-8 holds characters from U+0240.
_BEYOND_LATIN = 0xC9

_WHITE_SPACE = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token, by id."""
    byte_of = _byte_of_character()
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = added[i] if i in added else bytes(byte_of[c] for c in token)
    return out


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """``[a, b]`` is true if a text is surely cut between bytes ``a`` and ``b``.

    That holds if no token has ``a`` before ``b`` and if ``b`` is white space
    after something else.
    """
    free = np.ones((256, 256), dtype=bool)
    for token in tokens:
        for a, b in zip(token, token[1:]):
            free[a, b] = False
    cuts = np.zeros((256, 256), dtype=bool)
    cuts[:, _WHITE_SPACE] = free[:, _WHITE_SPACE]
    cuts[_WHITE_SPACE] = False
    return cuts


class FragmentEncoder:
    """Encodes texts fragment by fragment and decodes lists of ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokens = token_bytes(self.tokenizer)
        self.cuts = forced_cuts(self.tokens)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [self.tokens[i] for i in added]
        self.latin = tiktoken.Encoding(
            "latin",
            pat_str=_WORDS,
            mergeable_ranks={t: i for i, t in enumerate(self.tokens) if i not in added},
            special_tokens={},
        )

    def fragments(self, text: bytes) -> Iterator[bytes]:
        """Pieces of ``text`` that can be encoded on their own."""
        view = np.frombuffer(text, dtype=np.uint8)
        start = 0
        for cut in (np.flatnonzero(self.cuts[view[:-1], view[1:]]) + 1).tolist():
            if cut >= start + FRAGMENT_BYTES:
                yield text[start:cut]
                start = cut
        if start < len(text):
            yield text[start:]

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of one text, given in UTF-8."""
        ids: list[int] = []
        plain = self._plain(text)
        for fragment in self.fragments(text):
            if plain or self._plain(fragment):
                ids += self.latin.encode_ordinary(fragment.decode())
            else:
                ids += self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
        return np.array(ids, dtype=np.uint32)

    def _plain(self, text: bytes) -> bool:
        """Whether the fast encoder knows all characters, and no special token stands in the text."""
        return (not text or max(text) < _BEYOND_LATIN) and not any(t in text for t in self.special)


@lru_cache(maxsize=1)
def encoder(definition: str) -> FragmentEncoder:
    """The worker's encoder for a tokenizer definition."""
    return FragmentEncoder(definition)


def decode_ids(tokens: list[bytes], ids: np.ndarray) -> str:
    """The text of a list of ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _lists(of: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, of)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(of).astype(np.int32)))


def _encode(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(first, DOCUMENTS)
                texts = part.column("text").cast(pa.binary())
                ids = [encode(t.as_py() or b"") for t in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], ["doc_id", "ids"])

    return run


def _decode(tokens: list[bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(first, DOCUMENTS)
                ids = part.column("ids")
                flat = ids.flatten().to_numpy()
                ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                texts = [decode_ids(tokens, flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"]
                )

    return run


def read_tokenizer(path: str | None = None) -> str:
    """A byte-level BPE tokenizer definition (JSON), by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    kind = json.loads(definition)
    if kind["model"]["type"] != "BPE" or (kind["pre_tokenizer"] or {}).get("type") != "ByteLevel" or kind["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without a normalizer can be cut at byte pairs")
    ids = kind["model"]["vocab"]
    if any(ids["".join(pair)] != 256 + i for i, pair in enumerate(kind["model"]["merges"])):
        raise ValueError("token ids must follow the order of merges")
    return definition


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each whole text.

    Every row of ``docs`` gives one row, null ids and repeated rows included.
    A null or empty text has no ids.  Special tokens are added to no text; a
    special token's own text within a document is encoded as that token.
    Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_encode(definition), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the text of each list of token ids."""
    tokens = token_bytes(Tokenizer.from_str(definition))
    return encoded.mapInArrow(_decode(tokens), "doc_id long, ids array<int>, decoded string")


def token_round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and of the decoded text."""
    decoded = decode_documents(encode_documents(docs, definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_round_trip(read_corpus(spark, tables_dir, "documents"), read_tokenizer())
