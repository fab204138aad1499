"""Ids and texts by a trie of words, against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from scorekeep.llm.trie_bpe import MergeVocabulary, TrieEncoder, decoded, encode


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json"


def check(path, texts, special=True):
    expected = Tokenizer.from_file(path)
    expected.encode_special_tokens = not special
    packed = TrieEncoder(MergeVocabulary.from_file(path, special)).packed(texts)
    ids = [own.ids for own in expected.encode_batch(texts, add_special_tokens=False)]
    assert [memoryview(own).cast("i").tolist() for own in packed] == ids


def test_ids_and_texts_equal_those_of_the_library(odd_docs, documents, path):
    expected, vocabulary = Tokenizer.from_file(path), MergeVocabulary.from_file(path)
    for docs in (odd_docs, documents):
        for row in encode(docs, vocabulary).withColumn("decoded", decoded("ids", vocabulary)).collect():
            assert row.ids == expected.encode(row.text or "", add_special_tokens=False).ids
            assert row.decoded == expected.decode(row.ids, skip_special_tokens=False) == (row.text or "")


def test_special_tokens_are_cut_out_or_plain_text(path):
    texts = ["a  <|endoftext|> b<|endoftext|>", "!!<|endoftext|>!", "<|endoftext", ""]
    check(path, texts)
    check(path, texts, special=False)


def test_every_character_and_repeated_ones(path):
    letters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    check(path, ["".join(f"a{x}b {x}{x} 1" for x in letters[i : i + 512]) for i in range(0, len(letters), 512)])
    check(path, [letter * n for letter in "a =-é日" for n in range(1, 40)] + ["xy" * 30_000, " " * 300 + "x"])


def test_random_words_of_few_letters(path):
    draw = random.Random(4)
    check(path, ["".join(draw.choices("abehinst r", k=300)) for _ in range(500)])


def test_tables_without_rows_and_missing_ids(no_docs, odd_docs, path):
    vocabulary = MergeVocabulary.from_file(path)
    assert encode(no_docs, vocabulary).count() == 0
    assert odd_docs.select(decoded(odd_docs.ids.cast("array<int>"), vocabulary)).count() == odd_docs.count()
    cut = odd_docs.limit(1).selectExpr("array(cast(160 as int)) as ids").select(decoded("ids", vocabulary).alias("t"))
    assert cut.first().t == "�"
