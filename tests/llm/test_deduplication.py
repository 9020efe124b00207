"""Exact, near and passage deduplication against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from trencher.llm import exact_dedup, simhash_dedup
from trencher.llm.components import components

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def equal_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def test_exact_duplicates_match_grouping_by_text(documents, odd_documents):
    rng = random.Random(1)
    long = sentence(rng, 3000)
    texts = [long, long + " end", long.replace(" ", "\n\n"), long[:-1] + "#", "a  b", "a b", "a b ", *[sentence(rng, 1) for _ in range(60)]]
    for docs in (documents(texts), odd_documents):
        rows = docs.distinct().collect()
        found = {row.doc_id: tuple(row)[1:] for row in exact_dedup.exact_duplicates(docs).collect()}
        assert found == equal_groups({row.doc_id: row.text or "" for row in rows})


def test_without_copies_keeps_all_columns_and_one_of_each(odd_documents):
    left = exact_dedup.without_copies(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(row.doc_id for row in left.collect()) == [0, 2, 3, 4, 5, 6]


def test_near_duplicates_match_all_pairs(documents, monkeypatch):
    rng = random.Random(2)
    base = [sentence(rng, 80) for _ in range(15)]
    texts = [None, "", "one", "one two"] + base + [f"{text} {rng.choice(WORDS)}" for text in base for _ in range(5)]
    docs = documents(texts)
    prints = {i: simhash_dedup.simhash(text or "") % 2**64 for i, text in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    expected = {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    for longest in (32, 1):  # short lists are compared in pairs, long ones through neighbours
        monkeypatch.setattr(simhash_dedup, "LONGEST_LIST", longest)
        assert {row.doc_id: tuple(row)[1:] for row in simhash_dedup.near_duplicates(docs).collect()} == expected


def test_near_duplicates_of_odd_and_no_rows(odd_documents):
    found = {row.doc_id: row for row in simhash_dedup.near_duplicates(odd_documents).collect()}
    assert len(found) == 14 and found[9].component_id == 0 and found[0].fingerprint == "0" * 16
    assert simhash_dedup.without_near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    assert {row.node: row.root for row in components(links).collect()} == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def without_repeats(texts, length=100):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id] = len(data), sum(gone), runs, bytes(char for char, away in zip(data, gone) if not away)
    return out


@pytest.mark.parametrize("without", [exact_dedup.without_copies, simhash_dedup.without_near_duplicates])
def test_filters_remove_only_copies_whatever_the_ids(spark, without):
    texts = ["the first of three quite different texts", "another one about rivers and boats", "numbers such as seven and nine"]
    rows = [(None, texts[0]), (5, texts[1]), (5, texts[2]), (5, texts[2]), (None, texts[1])]
    left = without(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[1], rows[2]], key=str)
