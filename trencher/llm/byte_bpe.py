"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by the vocabulary's split pattern, and each
pre-token is merged on its own.  Texts longer than ``chunk_chars`` are
pre-tokenised in overlapping chunks side by side; neighbouring chunks are
stitched at the first position after the seam where both have a boundary.  The
pattern never looks back, so from a shared boundary on both splits agree.  The
text is then cut at such boundaries and the pieces are encoded.

Null and empty texts give an empty list of ids, which decodes to empty bytes.
Every row is encoded on its own: repeated rows and extra columns do no harm.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 18
OVERLAP_CHARS = 1 << 10


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as file:
        return file.read()


def _ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(ranks_file), special_tokens={})


# White space is named by its property: the usual class differs between libraries.
_SPLIT = regex.compile(
    SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
)


#: How near a cut a start may lie and still be certain: the longest fixed ending has three characters.
_MARGIN = 3


def _starts(text: str, begin: int, end: int) -> list[int]:
    end = min(end, len(text))
    found = [m.start() for m in _SPLIT.finditer(text, begin, end, concurrent=True)]
    return found if end == len(text) else [at for at in found if at <= max(begin, end - _MARGIN)]


def pretoken_starts(text: str, chunk: int, overlap: int) -> list[int]:
    """Start of every pre-token of ``text``, from chunks split side by side and stitched."""
    seams = range(0, len(text), chunk)
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(lambda at: _starts(text, at, at + chunk + overlap), seams))
    known = parts[0]
    for seam, part in zip(seams[1:], parts[1:]):
        if known[-1] > part[-1]:
            continue
        shared = set(part)
        at = next((i for i in range(int(np.searchsorted(known, seam)), len(known)) if known[i] in shared), None)
        if at is None:  # no common boundary in the overlap: go on from the last certain one
            for m in _SPLIT.finditer(text, known.pop()):
                known.append(m.start())
                if m.start() > part[-1] or m.start() >= seam and m.start() in shared:
                    break
            at = len(known) - 1
        if known[at] in shared:
            known = known[:at] + part[part.index(known[at]) :]
    return known


def stretches(text: str, chunk: int, overlap: int) -> list[str]:
    """``text`` cut at pre-token boundaries into stretches of about ``chunk`` characters."""
    if len(text) <= chunk + overlap:
        return [text]
    starts = np.array(pretoken_starts(text, chunk, overlap))
    cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, starts[-1] + 1, chunk))]).tolist()
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode(spark: SparkSession, text: Column, ranks_file: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> Column:
    """Token ids (``array<int>``) of a text column."""
    ranks = spark.sparkContext.broadcast(ranks_file)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _vocabulary(ranks.value)
        for batch in batches:
            rows = []
            for value in batch:
                parts = stretches(value.as_py() or "", chunk_chars, overlap_chars)
                rows.append(np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]))
            offsets = np.cumsum([0, *map(len, rows)]).astype("<i4")
            yield pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype("<i4"))

    return ids(text)


def decode(ids: Column, ranks_file: bytes) -> Column:
    """Bytes (``binary``) of a column of token ids: the tokens' bytes, joined.  Unknown ids are skipped."""
    names = {rank: token.hex() for token, rank in _ranks(ranks_file).items()}
    tokens = F.from_json(F.lit(json.dumps([names.get(i) for i in range(max(names) + 1)])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), ""))


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, token_ids."""
    return docs.select("doc_id", encode(docs.sparkSession, F.col("text"), read_ranks(ranks_path)).alias("token_ids"))


def token_report(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    encoded = encode_documents(docs, ranks_path)
    return encoded.withColumn("decoded", decode(F.col("token_ids"), read_ranks(ranks_path))).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every text in ``documents``."""
    return token_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
