"""BPE with word ends: texts to token ids and back, cut where no token can reach across.

The vocabulary works on lower-cased words; white space is dropped.  A word's
last symbol carries the word end, written here as one more byte after the word.
Merging only ever joins neighbours into tokens of the vocabulary, so two
neighbouring bytes that stand side by side in no token are never joined: there a
text may be cut, and its fragments encoded on their own and put together again.
Nothing follows a word end inside a token, so every word end is such a cut;
long runs of letters are cut inside too.  As most fragments return again and
again, each task remembers their ids.

Names of special tokens that stand in a text give their ids.  Null and empty
texts give an empty list, which decodes to the empty text.  Every row is encoded
on its own: repeated rows and extra columns do no harm.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

DEFAULT_VOCABULARY = "word_bpe_49k.json"
WORD_END = b" "
#: Fragments whose ids a task remembers, and the longest of them in bytes.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64
ENCODED = "token_ids array<int>, ids_sha256 string"


def read_vocabulary(path: str | None = None) -> bytes:
    """The tokenizer file at ``path``, by default the one with word ends in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb") as file:
        return file.read()


def byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else the next one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in prints else next(others)) for byte in range(256))


class Fragments(dict):
    """Ids (packed, 32 bits each) of fragments; unknown ones are merged when they are asked for."""

    def __init__(self, model: dict):
        super().__init__()
        merges = [tuple(pair) for pair in model["merges"]]
        self.inner = BPE(model["vocab"], merges)
        self.final = BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"])
        self.letters = byte_letters()

    def __missing__(self, fragment: bytes) -> bytes:
        ends = fragment.endswith(WORD_END)
        letters = fragment.removesuffix(WORD_END).decode("latin-1").translate(self.letters)
        found = (self.final if ends else self.inner).tokenize(letters)
        ids = np.array([token.id for token in found], "<i4").tobytes()
        if len(fragment) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[fragment] = ids
        return ids


class Encoder:
    """Encodes texts with the vocabulary of a tokenizer file."""

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        model = content["model"]
        self.library = Tokenizer.from_buffer(vocabulary)
        self.fragments = Fragments(model)
        self.joined = joined_pairs(model["vocab"], model["end_of_word_suffix"])
        self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {token["content"]: np.array([token["id"]], "<i4").tobytes() for token in content["added_tokens"]}
        self.names = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, packed."""
        parts = self.names.split(text) if self.special else [text]
        return b"".join([self.special[part] if i % 2 else self.encode_plain(part) for i, part in enumerate(parts)])

    def encode_plain(self, text: str) -> bytes:
        # Letters are lower-cased one by one: a final sigma is no exception.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        stream = " ".join([*self.words.findall(plain), ""])
        if not stream.isprintable():  # characters that this Python may not know or class as the vocabulary's library does
            plain = self.library.normalizer.normalize_str(text)
            stream = " ".join([*[plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)], ""])
        return b"".join(map(self.fragments.__getitem__, cut(stream.encode(), self.joined)))


def joined_pairs(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """For each two bytes, as one number, whether they are neighbours inside any token."""
    byte_of = {ord(letter): byte for byte, letter in enumerate(byte_letters())}
    pairs = np.zeros(1 << 16, bool)
    for token in vocab:
        ends = token.endswith(suffix)
        stem = token.removesuffix(suffix).translate(byte_of).encode("latin-1") + (WORD_END if ends else b"")
        for left, right in zip(stem, stem[1:]):
            pairs[left << 8 | right] = True
    return pairs


def cut(stream: bytes, joined: np.ndarray) -> list[bytes]:
    """``stream`` in fragments, cut between all neighbours that no token joins."""
    if not stream:
        return []
    byte = np.frombuffer(stream, "u1")
    ends = (np.flatnonzero(~joined[byte[:-1].astype("u2") << 8 | byte[1:]]) + 1).tolist()
    return [stream[a:b] for a, b in zip([0, *ends], [*ends, len(stream)])]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def encode(spark: SparkSession, text: Column, vocabulary: bytes) -> Column:
    """Token ids of a text column and the digest of these ids as little-endian 32-bit numbers (see ``ENCODED``)."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(ENCODED)
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows = [encoder.encode(value.as_py() or "") for value in batch]
            offsets = np.cumsum([0, *[len(row) // 4 for row in rows]]).astype("<i4")
            lists = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), "<i4"))
            yield pa.StructArray.from_arrays([lists, pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())], ["token_ids", "ids_sha256"])

    return ids(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """Text of a column of token ids: the tokens as the vocabulary writes them, joined by spaces; unknown ids are skipped."""
    content = json.loads(vocabulary)
    names = {i: token for token, i in content["model"]["vocab"].items()} | {token["id"]: token["content"] for token in content["added_tokens"]}
    tokens = F.from_json(F.lit(json.dumps([names.get(i) for i in range(max(names) + 1)])), "array<string>")
    return F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), " ")


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, token_ids, ids_sha256."""
    return docs.select("doc_id", encode(docs.sparkSession, F.col("text"), read_vocabulary(vocabulary_path)).alias("encoded")).select("doc_id", "encoded.*")


def token_report(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    decoded = decode(F.col("token_ids"), read_vocabulary(vocabulary_path))
    return encode_documents(docs, vocabulary_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256")
    )


def document_word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-end BPE token counts and digests of every text in ``documents``."""
    return token_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
