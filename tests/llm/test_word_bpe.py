"""Word-end BPE against the tokenizers library on whole texts."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from trencher.llm import word_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.DEFAULT_VOCABULARY)
#: Letters of several scripts, digits, signs, marks that combine, white space and controls; made up for the test.
LETTERS = "aabcdeeinorsstABCÉéßΣσİıàñ12٣½'’.,-!?  \t\n \u0085́​中文語ไทย😀\U0001f468‍\x00\x1fᲉꟋ"


def random_texts(n):
    rng = random.Random(7)
    pieces = [*LETTERS, "it's", "they'll", "'s's", "zqxj", "<|endoftext|>", "<|startoftext|>", "<|end", "internationalisation"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_ids_and_decoded_texts_are_those_of_the_library(spark, odd_documents, documents):
    library = Tokenizer.from_file(PATH)
    for docs in (odd_documents, documents(random_texts(400))):
        texts = {row.doc_id: row.text or "" for row in docs.collect()}
        rows = word_bpe.token_report(docs).collect()
        assert len(rows) == docs.count()
        for row in rows:
            ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
            decoded = library.decode(ids, skip_special_tokens=False)
            expected = len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()
            assert tuple(row)[1:] == expected, texts[row.doc_id][:80]


def test_every_character_is_treated_as_in_the_library():
    library, encoder = Tokenizer.from_file(PATH), word_bpe.Encoder(word_bpe.read_vocabulary(PATH))
    for code in [*range(0xD800), *range(0xE000, 0x11000, 3), *range(0x11000, 0x20000, 17)]:
        text = f"ab{chr(code)}cZ'{chr(code)}s"
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(code)


def test_fragments_are_cut_inside_words_too_and_forgetting_them_changes_nothing(monkeypatch):
    encoder = word_bpe.Encoder(word_bpe.read_vocabulary(PATH))
    text = "qzxjqvwkq ж中" * 50
    before = encoder.encode(text)
    assert len(word_bpe.cut("qzxjqvwkq ".encode(), encoder.joined)) > 1
    monkeypatch.setattr(word_bpe, "REMEMBERED", 2)
    assert encoder.encode(text + " other words") [: len(before)] == before


def test_empty_table(documents):
    assert word_bpe.token_report(documents([])).collect() == []
