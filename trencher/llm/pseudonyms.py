"""Personal data replaced by pseudonyms of the same format.

Card numbers, international account numbers, phone and social security numbers,
network addresses, dates and the names in e-mail addresses are permuted under a key within their own format: a valid
card number becomes another valid one, a date another date.  Numbers that fail
the check of every kind, such as cards with a wrong check digit, stay as they are.
A Feistel network permutes the numbers up to the next power of four; results
beyond the format's range are permuted again until they fall inside.  Equal
values get equal pseudonyms in all documents, so links between them stay.

Null texts stay null, and texts without personal data stay as they are.  Rows
are handled one by one; repeated rows need no care.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Country calling codes of one and two digits; all others have three.
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)(?=@([A-Za-z0-9-]+\.[A-Za-z0-9.-]*[A-Za-z]))", re.A)
#: Where a number of several digits or an international account number begins.
START = re.compile(r"(?<!\d)(?:[+(]?\d(?=(?:[ ./()-]{0,2}\d){3})|[A-Z]{2}\d\d(?= ?[A-Z\d]))", re.A)
#: Countries by the length of their international account numbers.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNT = "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}(?![A-Z])" for length, names in ACCOUNTS.items())
#: Kinds and their forms, in the order in which they are tried at each start.
#: Letters may touch a number; the fraction of a decimal number is none, nor is a
#: version such as v1.2.3.4 an address.
FORMS = [
    (kind, re.compile(rf"(?:{form})(?!\d)", re.A))
    for kind, form in (
        ("account", ACCOUNT),
        ("day", r"\d{4}-\d\d-\d\d|(?<!\d[./])\d\d?[./]\d\d?[./]\d{4}(?![./]\d)"),
        ("address", r"(?<!\d\.)(?<!\b[vV])\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"),
        ("phone", r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"),
        ("phone", r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}"),
        ("phone", r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"),
        ("phone", r"(?<![a-fA-F])(?<!\d[ .-])0[1-9](?:[ .-]?\d){8,9}(?![ .-]?\d|[A-Za-z])"),
        ("social", r"(?<!\d-)\d{3}([ -])\d\d\1\d{4}(?!-\d)"),
        ("card", r"(?<!\d\.)\d{13,19}(?!\.\d)"),
        ("card", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{1,3}"),
        ("card", r"\d{4}([ -])\d{4}\1\d{4}\1\d{1,4}"),
        ("card", r"\d{4}([ -])\d{6}\1\d{4,5}"),
        ("card", r"(?<!\d[ .-])\d(?:[ -]?\d){12,18}(?![ .-]?\d)"),
    )
]


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``, one-to-one for each key and kind."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = blake2b(f"{kind}:{size}:{i}:{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def into(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in turn."""
    rest = iter(digits)
    return "".join(next(rest) if char.isdigit() else char for char in shape)


def other_card(found: str, key: bytes) -> str | None:
    """Another valid card number; None if the check digit of ``found`` is wrong."""
    digits = re.sub(r"\D", "", found)
    body = digits[:-1]
    if check_digit(body) != digits[-1]:
        return None
    changed = str(permute(int(body), 10 ** len(body), key, "card")).zfill(len(body))
    return into(found, changed + check_digit(changed))


def other_phone(found: str, key: bytes) -> str | None:
    """Another phone number with the same country code or leading zero; None if the length or the code is impossible."""
    digits = re.sub(r"\D", "", found)
    if not 8 <= len(digits) <= 15 or found.startswith("+0"):
        return None
    if found[0] == "+":
        keep = next((n for n in (1, 2) if digits[:n] in CALLING_CODES), 3)
    else:
        keep = 2 if re.match("0[1-9]", found) else 0
    body = digits[keep:]
    return into(found, digits[:keep] + str(permute(int(body), 10 ** len(body), key, "phone")).zfill(len(body)))


def remainder(country: str, check: str, rest: str) -> int:
    """An account number modulo 97, with letters read as 10 to 35; 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in rest.replace(" ", "") + country + check)) % 97


def other_account(found: str, key: bytes) -> str | None:
    """Another valid account number of the same country; None if the check digits of ``found`` are wrong."""
    country, check, rest = found[:2], found[2:4], found[4:]
    if remainder(country, check, rest) != 1:
        return None
    rest = other_name(rest, key, "account")
    return f"{country}{98 - remainder(country, '00', rest):02}{rest}"


def is_social(digits: str) -> bool:
    """Whether a social security number may read so: no part is all zeros, and some areas are never given out."""
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def other_social(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not is_social(digits):
        return None
    while True:
        digits = str(permute(int(digits), 10**9, key, "social")).zfill(9)
        if is_social(digits):
            return into(found, digits)


def other_day(found: str, key: bytes) -> str | None:
    """Another day in the same notation; None if ``found`` is no date."""
    parts = [int(part) for part in re.split(r"\D", found)]
    first_year = len(re.split(r"\D", found)[0]) == 4
    year, month, day = parts if first_year else parts[::-1]
    month_first = not first_year and month > 12
    try:
        at = date(year, *((day, month) if month_first else (month, day)))
    except ValueError:
        return None
    if not FIRST_DAY <= at <= LAST_DAY:
        return None
    other = FIRST_DAY + timedelta(permute((at - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "day"))
    if first_year:
        return other.isoformat()
    mark = re.search(r"\D", found)[0]
    return mark.join(f"{part:02}" for part in ((other.month, other.day) if month_first else (other.day, other.month))) + f"{mark}{other.year}"


def other_address(found: str, key: bytes) -> str | None:
    parts = [int(part) for part in found.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def other_name(found: str, key: bytes, kind: str = "name") -> str:
    """Letters for letters and digits for digits; case and marks stay."""
    sizes = [26 if c.isalpha() else 10 if c.isdigit() else 1 for c in found]
    value, size = 0, 1
    for char, n in zip(found.lower(), sizes):
        value, size = value * n + ("abcdefghijklmnopqrstuvwxyz".find(char) if n == 26 else int(char) if n == 10 else 0), size * n
    if size == 1:
        return found
    value, out = permute(value, size, key, kind), []
    for char, n in zip(reversed(found), reversed(sizes)):
        value, at = divmod(value, n)
        new = chr(97 + at) if n == 26 else str(at) if n == 10 else char
        out.append(new.upper() if char.isupper() else new)
    return "".join(reversed(out))


CHANGES = {
    "account": other_account,
    "day": other_day,
    "address": other_address,
    "phone": other_phone,
    "social": other_social,
    "card": other_card,
}


def numbers_replaced(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with other numbers for those that pass the check of their kind, and how many did."""
    parts, copied, at, n = [], 0, 0, 0
    while start := START.search(text, at):
        at = start.start() + 1
        for kind, form in FORMS:
            found = form.match(text, start.start())
            if found and (other := CHANGES[kind](found[0], key)):
                parts += text[copied : found.start()], other
                copied = at = found.end()
                n += 1
                break
    return "".join(parts) + text[copied:], n


def pseudonymiser(key: bytes) -> Callable[[str], tuple[str, int]]:
    """A function from a text to the text with pseudonyms and their number."""

    def replaced(text: str) -> tuple[str, int]:
        if "@" not in text:
            return numbers_replaced(text, key)
        parts, name_end, domain_end, n = [], 0, 0, 0
        for name in [*EMAIL.finditer(text), None]:
            stop = name.start() if name else len(text)
            domain_end = min(domain_end, stop)
            between, more = numbers_replaced(text[domain_end:stop], key)
            parts += text[name_end:domain_end], between
            n += more
            if name:
                parts.append(other_name(name[0], key))
                name_end, domain_end, n = name.end(), name.end(2), n + 1
        return "".join(parts), n

    return replaced


def pseudonymised(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` as doc_id, text with pseudonyms, n_found (personal data seen)."""

    @F.arrow_udf("struct<text:string,n_found:long>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        change = pseudonymiser(key)
        for batch in batches:
            rows = [change(text) if text is not None else (None, 0) for text in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["text", "n_found"])

    return docs.select("doc_id", replaced("text").alias("new")).select("doc_id", "new.*")


def document_pseudonyms(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """Every text of ``documents`` with pseudonyms, linked with those of other runs under the same ``key``.

    Without a key one is drawn for this run alone.
    """
    return pseudonymised(spark.read.parquet(f"{sf_dir}/documents.parquet"), key or secrets.token_bytes(32))
