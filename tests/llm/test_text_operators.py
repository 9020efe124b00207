"""Filters, tokens and classifiers on small rows.  All texts and credentials are made up for the tests."""

import hashlib
import os
import random
import re

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from trencher.llm import byte_bpe, decontamination, labelled, pseudonyms, quality, secrets_scan, toxicity, url_filter


def test_decontamination_matches_shingle_sets(spark, documents, odd_documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(3))
    items = [" ".join(word() for _ in range(n)) for n in (4, 5, 12, 30, 33, 60)]
    texts = [" ".join([word() for _ in range(rng.randint(0, 300))] + item.split()[: rng.choice([len(item), 26])]) for item in items for _ in range(6)]
    table = spark.createDataFrame(list(enumerate([*items, None, ""])), "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    docs = documents(texts)
    assert {(row.doc_id, row.item_id) for row in decontamination.contained_items(docs, table).collect()} == expected and expected
    left = decontamination.without_benchmark(docs, table)
    assert left.columns == docs.columns and left.count() == len(texts) - len({d for d, _ in expected})
    assert decontamination.contained_items(odd_documents, table).count() == 0


def test_tokens_equal_plain_encoding_and_decode_to_the_text(spark, odd_documents):
    ranks = byte_bpe.read_ranks()
    encoding = byte_bpe._vocabulary(ranks)
    encoded = odd_documents.select("text", byte_bpe.encode(spark, F.col("text"), ranks, 64, 16).alias("ids"))
    for row in encoded.withColumn("bytes", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert row.ids == encoding.encode_ordinary(row.text or "") and bytes(row.bytes) == (row.text or "").encode()
    report = {row.doc_id: row for row in byte_bpe.token_report(odd_documents).collect()}
    assert report[0].ids_sha256 == report[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_stretches_meet_at_true_boundaries():
    encoding = byte_bpe._vocabulary(byte_bpe.read_ranks())
    rng = random.Random(6)
    for _ in range(500):
        text = "".join(rng.choice("a1 '\n!sll") for _ in range(rng.randint(1, 80)))
        parts = byte_bpe.stretches(text, rng.randint(1, 12), rng.randint(0, 6))
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("job, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_tell_held_out_documents_apart(spark, sf01, job, label):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    report = toxicity.document_toxicity if job is toxicity else quality.document_quality
    rows = report(spark, sf01).where("held_out").join(labels, "doc_id").select(F.col(label).alias("label"), "predicted").collect()
    right = sum(row.label == row.predicted for row in rows)
    assert right >= 0.9 * len(rows) and docs.count() == report(spark, sf01).count()


def test_a_very_long_text_leaves_room_for_others():
    assert labelled.within_budget([12_000_001, 10, 11_999_999, 20]) == [1, 3]


def test_toxicity_tolerates_gaps_and_inserted_characters():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghmnrtuw") for _ in range(rng.randint(2, 7)))
    plain = [" ".join(word() for _ in range(40)) for _ in range(300)]
    toxic = [text.replace(" ", " zolkiv ", 1) for text in plain[:60]]
    model = toxicity.fit(toxic + plain[60:], [1] * 60 + [0] * 240)
    texts = ["you zolkiv", "you z o l k i v", "you z.o.l.k.i.v", "you zolxkiv", "you are here", ""]
    predicted = model.probability(model.margins(texts, {}, set())) >= toxicity.TOXIC_FROM
    assert predicted.tolist() == [True, True, True, True, False, False]


def test_classifiers_without_labels_and_on_odd_rows(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (
        toxicity.toxicity_scores(odd_documents, toxicity.fit_documents(odd_documents, none)),
        quality.quality_scores(odd_documents, quality.fit_documents(odd_documents, none)),
    ):
        assert all(0 <= row.score <= 1 and row.predicted == 0 for row in scores.collect()) and scores.count() == 15


def test_url_rules_and_list(spark):
    urls = ["http://A.Example.org/es/1?q", "https://x.com", "https://www.bad.net/p/?utm_source=m#top", "bad.net/p", None, "http://ok.net/p", "http://myexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/")]
    listed = spark.createDataFrame([("http://bad.net/p",), (None,)], "url string")
    found = {row.page_id: tuple(row)[1:] for row in url_filter.judge(pages, rules, listed).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("x.com", "", None, "allow"),
        2: ("www.bad.net", "/p/", None, "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("ok.net", "/p", None, "allow"),
        6: ("myexample.org", "/es/", "org/", "allow"),
    }


def test_secret_spans(documents, odd_documents):
    key = "Zk3vQ9xR7tLm2WpB8nYc4Hs6"
    texts = ["secret=token:abcdefgh", f"é password = '{key}'", "AKIA" + "A1" * 8, "0" * 24, f"see {key} here", "key 123e4567-e89b-12d3-a456-426614174000"]
    spans = [row.spans for row in secrets_scan.scan(documents(texts)).orderBy("doc_id").collect()]
    assert spans == ["", "assign:2:38", "access:0:20", "hex:0:24", "entropy:4:28", ""]
    assert {row.spans for row in secrets_scan.scan(odd_documents).collect()} == {""}


def test_marks_beside_a_key_do_not_hide_it():
    key = "3F9A07C2E5B81D64F0A92C7B5E38D146"  # made up for the test
    for text in (key, f"sig={key}", f"/hook/{key}", f"{key}_"):
        (start, _, end), = secrets_scan.random_spans(text, [])
        assert start <= text.index(key) and end >= text.index(key) + len(key)
    assert secrets_scan.random_spans("/a1/98079157627644901234", []) == []


def test_placeholders_hide_only_themselves():
    key = "Zk3vQ9xR7tLm2WpB8nYc4Hs6"  # made up for the test, as are the other strings
    for text in (f"https://git.host.io/team/examples/raw/{key}", f"{key}00000{key}", f"{key}/placeholder"):
        spans = secrets_scan.random_spans(text, [])
        assert any(start <= text.rindex(key) and end >= text.rindex(key) + len(key) for start, _, end in spans)
    for text in ("wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "placeholder-1234567890abcdef", "id=123e4567-e89b-12d3-a456-426614174000"):
        assert secrets_scan.random_spans(text, []) == []


def test_pseudonyms_keep_format_and_links(documents, odd_documents):
    texts = ["pay 4111111111111111 on 2024-02-29 to ann.lee7@mail.example.com", "again 4111111111111111, 31.12.1999, 10.0.0.1 or +1 (202) 555-0123", "999.1.1.1 and 2024-13-45"]
    first, second, third = [row.text for row in pseudonyms.pseudonymised(documents(texts), b"k").orderBy("doc_id").collect()]
    card = re.search(r"\d{16}", first)[0]
    assert card in second and card != "4111111111111111" and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert re.fullmatch(r"pay \d{16} on \d{4}-\d\d-\d\d to [a-z]{3}\.[a-z]{3}\d@mail\.example\.com", first)
    assert re.fullmatch(r"again \d{16}, \d\d\.\d\d\.\d{4}, [\d.]+ or \+1 \(\d{3}\) \d{3}-\d{4}", second) and third == texts[2]
    assert sorted(pseudonyms.permute(i, 37, b"k", "x") for i in range(37)) == list(range(37))
    assert pseudonyms.pseudonymised(odd_documents, b"k").exceptAll(odd_documents.select("doc_id", "text", F.lit(0).cast("long"))).count() == 0


def test_only_valid_numbers_get_pseudonyms():
    change = pseudonyms.pseudonymiser(b"k")
    # All numbers are made up for the test.
    for plain in ("4111111111111112", "order 123456789 of 987654321012", "999.1.1.1", "2024-13-45", "000-12-3456", "+0 123 456 789"):
        assert change(plain) == (plain, 0)
    for valid in ("4111111111111111", "12 4111 1111 1111 1111 77", "3782 822463 10005", "123-45-6789", "0912 345 678", "+12025550123"):
        text, n = change(valid)
        assert n == 1 and text != valid and re.sub(r"\d", "9", text) == re.sub(r"\d", "9", valid) and change(text)[1] == 1
    assert re.fullmatch(r"12 [\d ]{19} 77", change("12 4111 1111 1111 1111 77")[0])


def test_numbers_may_touch_letters_and_marks():
    change = pseudonyms.pseudonymiser(b"k")
    # All numbers and addresses are made up for the test.
    for text in ("No.4111111111111111", "card_4111111111111111x", "1990-05-01T00:00:00Z", "born_1990-05-01", "ip_10.0.0.1"):
        new, n = change(text)
        assert n == 1 and new != text and re.sub(r"[\d.]+", "9", new) == re.sub(r"[\d.]+", "9", text)
    for text in ("DE89370400440532013000", "IBAN:GB82 WEST 1234 5698 7654 32 BIC ABC", "NO9386011117947"):
        new, n = change(text)
        assert n == 1 and new != text and re.sub("[A-Z]", "A", re.sub(r"\d", "9", new)) == re.sub("[A-Z]", "A", re.sub(r"\d", "9", text))
        assert change(new)[1] == 1
    for plain in ("DE88370400440532013000", "0.4111111111111111", "v1.2.3.4", "1.2.3.4.5"):
        assert change(plain) == (plain, 0)
    new, n = change("a.1990-05-01@m1.example.com 1990-05-01")
    assert n == 2 and re.fullmatch(r"[a-z]\.\d{4}-\d\d-\d\d@m1\.example\.com \d{4}-\d\d-\d\d", new)


def test_pipeline_drops_copies_and_ends_in_tokens(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    left = corpus_pipeline.run(spark, sf01)
    assert left.columns == ["doc_id", "token_ids", "decoded_sha256"] and 0 < left.count() < docs.count()
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("decoded_sha256"))
    assert left.select("doc_id", "decoded_sha256").exceptAll(digests).isEmpty()


def test_a_key_beside_a_known_form_is_found(documents):
    hexadecimal, key = "3f9a07c2e5b81d64f0a92c7b", "Zk3vQ9xR7tLm2WpB8nYc4Hs6"  # made up for the test
    row = secrets_scan.scan(documents([f"{hexadecimal}/{key}"])).first()
    assert row.spans.split(",")[0] == "hex:0:24" and re.fullmatch(r"entropy:2[45]:49", row.spans.split(",")[1])


def test_one_phone_number_has_one_pseudonym_however_it_is_written():
    change = pseudonyms.pseudonymiser(b"k")
    # All numbers are made up for the test.
    for forms in (["+49 30 12345678", "+493012345678", "+49-30-1234-5678"], ["+84 912 345 678", "+84912345678"], ["+1 (202) 555-0123", "+12025550123"]):
        new = {re.sub(r"\D", "", change(form)[0]) for form in forms}
        assert len(new) == 1 and change(forms[0])[0] != forms[0]
        code = re.match(r"\+\d+", forms[0])[0]
        assert all(change(form)[0].startswith(code) for form in forms)


def test_decontamination_judges_rows_without_or_with_shared_ids(spark):
    item = "one two three four five six seven eight"
    docs = spark.createDataFrame([(None, f"see {item}"), (1, item), (1, "clean text"), (None, "clean too")], "doc_id long, text string")
    left = decontamination.without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(row.text for row in left.collect()) == ["clean text", "clean too"]


def test_quality_does_not_mind_a_column_named_label(spark, documents):
    docs = documents(["good words here", "bad"] * 10).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int")
    assert quality.quality_scores(docs, quality.fit_documents(docs, labels)).count() == 20


@pytest.mark.parametrize("job", [
    toxicity.document_toxicity, quality.document_quality, secrets_scan.document_secrets, pseudonyms.document_pseudonyms,
    byte_bpe.document_tokens, decontamination.contaminated_documents,
])
def test_empty_tables(spark, documents, scratch_dir, job):
    documents([]).drop("score").withColumn("n_chars", F.lit(None).cast("long")).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert job(spark, scratch_dir).collect() == []
