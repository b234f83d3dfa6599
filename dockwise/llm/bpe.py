"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a text's prefix ends in exactly one token. An automaton lists
the vocabulary's tokens that end at each position; the last token is the one
compatible with the last token of the prefix before it. Following these tokens
backwards gives exactly the ids that merging by rank gives.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Stands for the end-of-word suffix as a single symbol.
WORD_END = "\ue000"

#: Below it no letter has parts to compose.
LATIN_END = "\u0250"

#: Encoded chunks of text that a Python worker remembers.
REMEMBERED = 1 << 18

#: Only stretches of so many characters are remembered, which bounds the memory:
#: in text without blanks, such as Chinese, a stretch may be as long as the text.
LONGEST_REMEMBERED = 24


def byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte value: printable
    Latin-1 characters for themselves, the others from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes with the vocabulary of a tokenizer file (JSON)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        suffix = spec["model"]["end_of_word_suffix"]
        vocab = {(t[:-len(suffix)] + WORD_END if t.endswith(suffix) else t): i
                 for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in spec["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.length = {i: len(t) for t, i in vocab.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        # The file's own normalisation and word pattern, which fix the version
        # of Unicode that counts; Latin letters are alike in all versions.
        rules = Tokenizer.from_str(content)
        self.normalise = rules.normalizer.normalize_str
        self.find_words = rules.pre_tokenizer.pre_tokenize_str
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_latin = regex.compile(pattern).findall
        self.symbols = byte_symbols()

        # When each pair merges, and out of which pair each token came.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            a, b = (x[:-len(suffix)] + WORD_END if x.endswith(suffix) else x for x in (a, b))
            pair = vocab[a], vocab[b]
            self.rank[pair] = rank
            self.parts.setdefault(vocab[a + b], (*pair, rank))

        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            # A token of several characters that no merge makes never occurs.
            if len(token.rstrip(WORD_END)) == 1 or i in self.parts:
                self.matches.add_word(token, i)
        self.matches.make_automaton()
        self.compatible = lru_cache(REMEMBERED)(self._compatible)
        self.encode_word = lru_cache(REMEMBERED)(self._encode_word)
        self.encode_chunk = lru_cache(REMEMBERED)(self._encode_chunk)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that touch the left (0) or right (1) end of a token while
        it is merged, each with the rank of the merge that ends it."""
        out, until = [(token, float("inf"))], float("inf")
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no pair of pieces at their common
        border merges before one of the two is taken up on its own side. Of
        equal merges the leftmost comes first."""
        return not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word whose bytes are written as visible symbols."""
        symbols = word + WORD_END
        last = [-1] * len(symbols)
        for end, token in self.matches.iter(symbols):
            before = end - self.length[token]
            if last[end] < 0 and (before < 0 or last[before] >= 0 and self.compatible(last[before], token)):
                last[end] = token
        ids, at = [], len(symbols) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.length[last[at]]
        return array("I", ids[::-1]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids of a text without blanks or line ends, 32 bits each."""
        ids = array("I")
        for part in self.split_special(chunk):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                if max(part) < LATIN_END:
                    words = [w.encode().decode("latin-1").translate(self.symbols) for w in self.find_latin(part.lower())]
                else:
                    words = [w for w, _ in self.find_words(self.normalise(part))]
                for word in words:
                    ids.frombytes(self.encode_word(word) if len(word) <= LONGEST_REMEMBERED else self._encode_word(word))
        return ids.tobytes()

    def encode(self, text: str) -> array:
        """The ids of a text. No token spans a blank, so chunks between blanks
        are encoded each for itself and mostly known already."""
        ids = array("I")
        known, fresh, longest = self.encode_chunk, self._encode_chunk, LONGEST_REMEMBERED
        ids.frombytes(b"".join([known(c) if len(c) <= longest else fresh(c) for c in text.replace("\n", " ").split(" ")]))
        return ids

    def forget(self) -> None:
        """Frees the remembered chunks. Spark keeps a Python worker for later
        jobs, which need the memory."""
        for remembered in (self.compatible, self.encode_word, self.encode_chunk):
            remembered.cache_clear()

    def decode(self, ids: array) -> str:
        """The tokens of the ids, joined by blanks."""
        return " ".join(map(self.names.__getitem__, ids))


_encoders: dict[int, Encoder] = {}


@contextmanager
def _shared_encoder(content) -> Iterator[Encoder]:
    """One encoder for each Python worker and vocabulary. What it remembers of
    the texts goes when a task ends."""
    key = content.id if hasattr(content, "id") else hash(content.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(content.value)
    try:
        yield _encoders[key]
    finally:
        _encoders[key].forget()


def vocabulary(spark: SparkSession, path: str | None = None):
    """The content of a tokenizer file for the executors, which need not see
    the folder. ``path`` defaults to the word vocabulary in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The documents with ``ids`` (array of int) instead of ``text``.

    Null text counts as empty and has no ids. Rows stand alone, so repeated
    ones are encoded alike; a column ``ids`` of the input is replaced.
    """
    content = vocabulary(docs.sparkSession, path)
    kept = [c for c in docs.columns if c not in ("text", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared_encoder(content) as encoder:
            for batch in batches:
                each = [encoder.encode(t.as_py() or "") for t in batch.column("text")]
                values = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(i, np.int32) for i in each)])
                offsets = np.cumsum([0, *map(len, each)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], ids], [*kept, "ids"])

    schema = docs.select(*kept, F.array().cast("array<int>").alias("ids")).schema
    return docs.select(*kept, "text").mapInArrow(encode, schema)


def encoding_report(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them."""
    content = vocabulary(docs.sparkSession, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _shared_encoder(content) as encoder:
            for batch in batches:
                counts, ids_digests, text_digests = [], [], []
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    counts.append(len(ids))
                    ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    text_digests.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                     pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")
