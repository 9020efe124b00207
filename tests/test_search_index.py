"""Searches through the piece index find what a search over all rows finds."""

from __future__ import annotations

from tests.oracle import assert_matches
from trencher.operators import search_index
from trencher.operators.listings import search_pattern
from trencher.plans import maintenance

# Names made up for the test.
NAMES = ["Nguyễn An", "NGUYỄN ân", "nguyen an", "guyễ", "ab", "", None, "100% an_toàn", "aaaa", "an  nguyễn", "x" * 3000 + "end", "ễnnguy"]
TERMS = ["nguyễn", "NGUYỄN", "guy%an", "ng_y", "an", "", "%", "aaa", "aaaaa", "xend", "an_to", "0% a", "nguy_n an", "zzz", "090 ", "\\%", "100\\% an"]


def test_index_finds_what_a_full_search_finds(spark, scratch_dir):
    phones = ["0901234567", None, "090 123", ""]
    rows = spark.createDataFrame([(n, name, phones[n % 4], n) for n, name in enumerate(NAMES)], "id long, name string, phone string, extra int")
    index = search_index.write_search_index(rows, "id", ["name", "phone"], f"{scratch_dir}/index")
    for term in TERMS:
        want = sorted(r.id for r in search_pattern(rows, ["name", "phone"], term).collect())
        found = search_index.search(index, term)
        assert (sorted(r.id for r in found.collect()), found.columns) == (want, rows.columns), term


def test_empty_table_has_an_index(spark, scratch_dir):
    rows = spark.createDataFrame([], "id long, name string")
    index = search_index.write_search_index(rows, "id", ["name"], f"{scratch_dir}/index")
    assert search_index.search(index, "anything").isEmpty() and search_index.search(index, "a").isEmpty()


def test_search_opens_only_the_folders_it_needs(spark, sf01, scratch_dir):
    found = maintenance.indexed_customer_search(spark, sf01, out=scratch_dir)
    plan = found._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan and "PartitionFilters: [folder" in plan
    assert assert_matches(found, search_index.INDEXED_CUSTOMER_SEARCH_SQL, sf01) > 0
