"""Secret scan: known forms of credentials, and random-looking strings.

Three forms are matched as they are: assignments to a telling name, access keys
and long hexadecimal strings.  Beside them, a window slides over every longer
string without spaces that has letters and digits; where the Shannon entropy of
its characters reaches the level of their class, so that a mark beside a key does
not hide it, the covered stretch is reported
as ``entropy``.  Counts are updated by the one character that leaves and the one
that enters.  Stretches inside a known form, identifiers in the usual grouped
notation and placeholders are left out.

Null and empty texts have no spans.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = "assign", "access", "hex", "entropy"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Entropy, in bits per character, from which a window counts: of hexadecimal digits only, of letters and digits, of any characters.
HEX_LEVEL, PLAIN_LEVEL, MIXED_LEVEL = 3.0, 3.7, 3.9
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
#: Identifiers in grouped notation, the sample key of manuals, and placeholders.  Windows that overlap them do not count.
ALLOWED = re.compile(
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    r"|[A-Za-z0-9+/]{30}EXAMPLEKEY|(?i:examples?|placeholder|x{5,}|0{5,})"
)
TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]
FIELDS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def has_both(string: str) -> bool:
    """Whether ``string`` has letters and digits."""
    return bool(re.search(r"[0-9]", string) and re.search("[A-Za-z]", string))


def random_stretches(string: str) -> list[tuple[int, int]]:
    """Stretches of ``string`` covered by windows that look random."""
    counts, total, found = Counter(), 0.0, []
    allowed = {i for m in ALLOWED.finditer(string) for i in range(*m.span())}
    last_allowed = -1
    last_letter = last_mark = -1  # where the last character beyond HEX_DIGITS, and beyond letters and digits, stands
    for end, char in enumerate(string, 1):
        total += TERMS[counts[char] + 1] - TERMS[counts[char]]
        counts[char] += 1
        if char not in HEX_DIGITS:
            last_letter = end - 1
            if not char.isalnum():
                last_mark = end - 1
        if end - 1 in allowed:
            last_allowed = end - 1
        start = end - WINDOW
        if start < 0:
            continue
        level = HEX_LEVEL if last_letter < start else PLAIN_LEVEL if last_mark < start else MIXED_LEVEL
        if last_allowed < start and log2(WINDOW) - total / WINDOW >= level:
            if found and start <= found[-1][1]:
                found[-1] = found[-1][0], end
            else:
                found.append((start, end))
        gone = string[start]
        total += TERMS[counts[gone] - 1] - TERMS[counts[gone]]
        counts[gone] -= 1
    return [(start, end) for start, end in found if has_both(string[start:end])]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as a position in ``KINDS``) and end of each known form."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def outside(start: int, end: int, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of the stretch from ``start`` to ``end`` between the known forms."""
    for a, _, b in known:
        if a < end and start < b:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def random_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The same for random-looking stretches outside the known forms."""
    found = []
    for m in CANDIDATE.finditer(text):
        for at, end in outside(m.start(), m.end(), known):
            string = text[at:end]
            if len(string) >= WINDOW and has_both(string):
                found += [(at + a, 3, at + b) for a, b in random_stretches(string)]
    return found


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame) -> DataFrame:
    """Per document the number of each known form, a digest of their spans and all spans as text."""

    @F.arrow_udf(f"struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                known = known_spans(text)
                kinds = Counter(kind for _, kind, _ in known)
                digest = hashlib.sha256(written(known).encode()).hexdigest()
                rows.append((kinds[0], kinds[1], kinds[2], digest, written(known + random_spans(text, known))))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = zip(*rows) if rows else [[]] * 5
            names = [field.split()[0] for field in FIELDS.split(", ")]
            yield pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    return docs.select("doc_id", spans("text").alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
