"""Token counts and ids against the public tokenizer libraries."""

import sentencepiece
import tiktoken

from scorekeep.llm import byte_bpe
from scorekeep.llm.sentencepiece_files import BYTE, NORMAL, UNIGRAM, UNKNOWN, model_file
from scorekeep.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def by_text(rows, *columns):
    return {row.text: tuple(row[c] for c in columns) for row in rows}


def test_token_counts_equal_those_of_a_unigram_tokenizer(odd_docs, documents, tokenizers):
    vocabulary = UnigramVocabulary.from_model(f"{tokenizers}/piece_bpe_32k.model")
    pieces = [("<unk>", 0.0, UNKNOWN), *((f"<0x{i:02X}>", 0.0, BYTE) for i in range(256))]
    pieces += [(piece, score, NORMAL) for piece, score in vocabulary.scores.items()]
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_file(pieces, UNIGRAM, spaces_as_marks=True))
    for docs in (odd_docs, documents):
        texts = [row.text or "" for row in docs.collect()]
        counted = [row.n_tokens for row in count_tokens(docs, vocabulary).collect()]
        assert counted == [len(tokenizer.encode(text)) for text in texts]


def test_of_equal_scores_the_longer_last_piece_wins():
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "▁a": -2.0, "ab": -2.0, "▁ab": -3.0}
    assert TokenCounter(UnigramVocabulary(scores)).count("ab") == 1
    assert TokenCounter(UnigramVocabulary(scores | {"▁ab": -3.5})).count("ab") == 2


def test_ids_equal_those_of_the_rank_library_and_decode_to_the_text(odd_docs, documents, tokenizers):
    entries = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    ranks = {entry: rank for rank, entry in enumerate(entries)}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for docs in (odd_docs, documents):
        for row in byte_bpe.encode(docs, entries).withColumn("decoded", byte_bpe.decoded("ids", entries)).collect():
            assert row.ids == expected.encode_ordinary(row.text or "")
            assert bytes(row.decoded) == (row.text or "").encode()


def test_every_character_is_split_as_by_the_rank_library(tokenizers):
    entries = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    ranks = {entry: rank for rank, entry in enumerate(entries)}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{x}b {x}{x} 1" for x in letters[i : i + 512]) for i in range(0, len(letters), 512)]
    packed = byte_bpe.Encoder(entries).packed(texts)
    assert [memoryview(ids).cast("i").tolist() for ids in packed] == expected.encode_ordinary_batch(texts)


def test_tables_without_rows(no_docs, tokenizers):
    entries = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    assert byte_bpe.encode(no_docs, entries).count() == 0
    assert count_tokens(no_docs, UnigramVocabulary({"▁": -1.0})).count() == 0
