"""Alignments of two tokenizers against a version that compares all tokens of a text."""

from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorekeep.llm import alignment
from scorekeep.llm.tables import saved
from scorekeep.llm.trie_bpe import MergeVocabulary


@pytest.fixture(scope="module")
def sides(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as file:
        return path, MergeVocabulary.from_file(path, special=False), file.read()


def spans(entries):
    end = 0
    for entry in entries:
        end += len(entry)
        yield end - len(entry), end


def plain_aligner(path, vocabulary, model):
    """Numbers of tokens, groups as text and links of a text, by definition."""
    a_side, b_side = Tokenizer.from_file(path), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_side.encode_special_tokens = True
    a_entries, b_entries = vocabulary.by_id(), alignment.PieceEncoder(model).entries

    def align(text):
        a, b = a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)
        if not text or b"".join(b_entries[i] for i in b) != f" {text}".encode():
            return 0, 0, "", Counter()
        a_spans, b_spans = (list(spans(entries[i] for i in ids)) for entries, ids in ((a_entries, a), (b_entries, b)))
        links = Counter(
            (x, y)
            for x, (start, end) in zip(a, a_spans, strict=True)
            for y, (own, last) in zip(b, b_spans, strict=True)
            if own < end and start < last
        )
        groups, start = [], 0
        for end in sorted({end for _, end in a_spans} & {end for _, end in b_spans}):
            inside = ([i for i, (x, y) in zip(ids, own, strict=True) if start <= x and y <= end] for ids, own in ((a, a_spans), (b, b_spans)))
            groups.append("|".join(",".join(map(str, ids)) for ids in inside))
            start = end
        return len(a), len(b), ";".join(groups), links

    return align


def check(docs, sides):
    aligned = saved(alignment.align(docs, *sides[1:]), "aligned")
    plain, rows = plain_aligner(*sides), docs.select("doc_id", "text").collect()
    expected = [(row.doc_id, *plain(row.text or "")) for row in rows]
    documents = Counter(pair for *_, links in expected for pair in links)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    wanted = sorted(
        (
            str(doc_id), n_a, n_b, groups.count("|"), groups, links.total(),
            sum(n for (a, b), n in links.items() if documents[a, b] == most[a]),
            sum(n * documents[pair] for pair, n in links.items()),
        )
        for doc_id, n_a, n_b, groups, links in expected
    )
    names = ("n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")
    assert sorted((str(row.doc_id), *(row[n] for n in names)) for row in alignment.score_links(aligned).collect()) == wanted


def test_alignments_equal_those_by_definition(spark, odd_docs, documents, sides, monkeypatch):
    letters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    # Made-up texts: characters of all kinds, marks that stand for spaces, names of special tokens.
    texts = ["".join(f"a{x}b {x}{x} 1" for x in letters[i : i + 50]) for i in range(0, len(letters), 20_000)]
    texts += ["a ", " ", "  a  b   ", "a▁b", "<s> <unk> <|endoftext|> <0x41>", "\x00a"]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sides)
    check(odd_docs.where("doc_id is null or doc_id not in (8, 9)"), sides)
    short = documents.where(F.length("text") < 1_000)
    check(short, sides)
    # Counts that come back in several portions give the same sums.
    monkeypatch.setattr(alignment, "MOST_PAIRS_AT_ONCE", 3_000)
    check(short.limit(100), sides)


def test_long_texts_and_tables_without_rows(odd_docs, no_docs, sides):
    rows = alignment.align(odd_docs, *sides[1:]).where("doc_id in (8, 9)").collect()
    assert all(row.n_a > 5_000 and row.n_groups > 0 for row in rows) and len(rows) == 2
    assert alignment.score_links(saved(alignment.align(no_docs, *sides[1:]), "aligned")).count() == 0
