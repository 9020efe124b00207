"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import numpy as np
import pytest

from trencher.llm import spelling
from trencher.llm.fm_index import WordIndex


def made_up_words(n, letters="abcéÿ", shortest=4, longest=9):
    rng = random.Random(5)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(shortest, longest))) for _ in range(n)})


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts, more=10):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= more * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_index_finds_words_with_one_error_behind_the_exact_part():
    words = made_up_words(400)
    found = WordIndex(words).one_error([*words, "aöbc"], np.array([len(word) // 2 for word in words] + [2]))
    pairs = set(map(tuple, found.T.tolist()))
    for i, word in enumerate(words):
        for k, other in enumerate(words):
            half = len(word) // 2
            if word[:half] == other[:half] and is_near(word[half:], other[half:]):
                assert (i, k) in pairs
    assert all(i == len(words) or is_near(words[i], words[k]) for i, k in pairs)


@pytest.mark.parametrize("index_letters", [10**6, 60])  # 60: common halves need several indexes
def test_near_words_match_a_comparison_of_all(spark, index_letters):
    words = made_up_words(300) + ["a" * 500, "a" * 501]
    table = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    found = {tuple(row) for row in spelling.near_words(table, index_letters).collect()}
    assert found == {(a, b, i) for a in words for i, b in enumerate(words) if is_near(a, b)}


def test_variants_follow_their_forms(spark):
    counts = {word: random.Random(word).choice([2, 3, 30, 31, 400, 5000]) for word in made_up_words(300)}
    counts |= {"restaurant": 5000, "restaurat": 40, "restauat": 4, "restauranta": 4, "zzzzzzz": 2}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {row.word: tuple(row)[1:] for row in spelling.spelling_variants(table).collect()} == expected_variants(counts)


def test_words_of_texts(documents):
    docs = documents([None, "", "Kitchen KITCHEN kitchen2kitchen", "short words", "Überraschung ÜBERraschung_überraschung", "x" * 30_000])
    runs = Counter(row.word for row in spelling.word_runs(docs).collect())
    assert runs == {"kitchen": 4, "Überraschung": 2, "überraschung": 1, "x" * 30_000: 1}
    assert {tuple(row) for row in spelling.vocabulary(spelling.word_runs(docs)).collect()} == {("kitchen", 4), ("Überraschung", 2)}


def test_empty_table(documents):
    found = spelling.spelling_variants(spelling.vocabulary(spelling.word_runs(documents([None]))))
    assert found.collect() == []
