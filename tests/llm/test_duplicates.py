"""Exact and near duplicates against brute-force versions."""

import itertools
import random
import re
from itertools import combinations

import numpy as np

from scorekeep.llm import exact_dedup, mixing, near_dedup, quality, tables
from scorekeep.llm.components import connected_components
from scorekeep.llm.exact_dedup import build_index, directory, drop_exact_duplicates, duplicate_groups
from scorekeep.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from scorekeep.llm.superminhash import signature
from scorekeep.llm.tables import saved


def stays(rows):
    """Row of a group that stays: longest text, smallest id, ids before nulls."""
    return min(rows, key=lambda row: (-len(row.text or ""), row.doc_id is None, row.doc_id or 0)).doc_id


def check_exact(docs, **index_options):
    groups = {}
    rows = docs.select("doc_id", "text").collect()
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row.text or ""), []).append(row)
    expected = sorted(
        (str(row.doc_id), str(stays(group)), len(group)) for group in groups.values() for row in group
    )
    found = duplicate_groups(build_index(docs, **index_options)).collect()
    assert sorted((str(row.doc_id), str(row.keep_id), row.group_size) for row in found) == expected
    assert len({row.keep_row_id for row in found}) == len(groups)
    return groups


def test_exact_groups_equal_brute_force(odd_docs, documents):
    check_exact(odd_docs)
    check_exact(documents, bucket_bytes=50_000)


def test_colliding_keys_are_told_apart_by_their_bytes(documents):
    check_exact(documents, key_bits=3)


def test_directory_splits_overfull_buckets_only():
    sizes = {0: 60, 1: 60, 2: 10, 3: 10, 8: 5}
    assert directory(sizes, 4, 100).tolist() == [0, 1, *[2] * 2, *[3] * 4, *[4] * 8] or directory(
        sizes, 4, 100
    ).tolist() == [0, 1, 2, 2, *[3] * 4, *[4] * 8]
    assert directory({}, 4, 100).tolist() == [0] * 16
    assert len(set(directory({5: 1000}, 4, 100))) == 5


def test_one_row_of_each_text_stays_with_all_columns(odd_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where("text = 'word'").count() == 1
    assert kept.count() == 7


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(rows, width):
    sets = [shingles(row.text, width) for row in rows]
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and label[i] != label[j]:
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    ids = {}
    for row, own in zip(rows, label, strict=True):
        ids.setdefault(own, []).append(row.doc_id)
    smallest = {own: min((i for i in group if i is not None), default=None) for own, group in ids.items()}
    return sorted((str(r.doc_id), len(s), str(smallest[x])) for r, s, x in zip(rows, sets, label, strict=True))


def check_near(docs, width=4):
    found = near_duplicate_groups(docs, width).collect()
    expected = brute_components(docs.select("doc_id", "text").collect(), width)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


def test_near_groups_equal_brute_force(odd_docs, documents):
    check_near(odd_docs)
    check_near(documents)


def test_links_among_many_edited_copies(spark):
    """Copies edited so much that many are linked with each other only, not with the first one."""
    draw = random.Random(3)
    text = [f"w{draw.randrange(5_000)}" for _ in range(200)]
    rows = []
    for i in range(150):
        words = list(text)
        for at in draw.sample(range(200), draw.randrange(2, 9)):
            words[at] = f"x{draw.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    check_near(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))


def test_one_row_of_each_near_group_stays(odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(map(str, [1, 3, 4, 5, 6, 7, 8, None, 9]))


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = [(order[i], order[i + 1]) for i in range(299) if i != 150]
    found = dict(connected_components(spark.createDataFrame([*links, (500, 500)], "a long, b long")).collect())
    assert {found[x] for x in order[:151]} == {min(order[:151])}
    assert {found[x] for x in order[151:]} == {min(order[151:])}


def test_tables_without_rows(no_docs):
    assert drop_exact_duplicates(no_docs).count() == 0
    assert drop_near_duplicates(no_docs).count() == 0


def test_rows_are_found_again_when_files_are_read_in_other_pieces(spark, documents, labels, tmp_path, monkeypatch):
    """The number of cores changes between reads, as when an executor is lost or joins."""
    documents.repartitionByRange(6, "doc_id").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    cores, key = itertools.cycle([1, 8]), "spark.sql.leafNodeDefaultParallelism"

    def saved_on_other_cores(table, name):
        spark.conf.set(key, next(cores))
        return saved(table, name)

    for module in (tables, exact_dedup, near_dedup, mixing, quality):
        monkeypatch.setattr(module, "saved", saved_on_other_cores)
    try:
        check_near(docs)
        stages = (drop_exact_duplicates, drop_near_duplicates, mixing.mixed_documents, lambda x: quality.good_documents(x, labels))
        for stage in stages:
            spark.conf.set(key, 8)
            kept = stage(docs)
            found = []
            for n in (1, 8):
                spark.conf.set(key, n)
                found.append(sorted(row.doc_id for row in kept.select("doc_id").collect()))
            assert found[0] == found[1]
            if stage is drop_exact_duplicates:
                texts = {re.sub(r"[\x20\x09-\x0D]", "", row.text or "") for row in documents.collect()}
                assert len(found[0]) == len(texts)
    finally:
        spark.conf.unset(key)


def test_pages_of_one_template_are_linked_as_by_brute_force():
    # Made-up shingles: pages share a template and differ in their own text, some only a little.
    draw = np.random.default_rng(8)
    pages = []
    for _ in range(12):
        template = draw.integers(0, 1 << 62, 120)
        for own in (2, 8, 14, 40):
            pages += [np.unique(np.r_[template, draw.integers(0, 1 << 62, own)]) for _ in range(3)]
    bare = [(i, i, signature(page.view(np.uint64), 160).astype(np.uint8).tobytes(), page) for i, page in enumerate(pages)]
    expected, found = list(range(len(pages))), list(range(len(pages)))

    def join(labels, a, b):
        labels[:] = [min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label for label in labels]

    for a, b in combinations(range(len(pages)), 2):
        if 100 * len(np.intersect1d(pages[a], pages[b])) >= 80 * len(np.union1d(pages[a], pages[b])):
            join(expected, a, b)
    for a, b in near_dedup._crossing(bare, 80):
        join(found, a, b)
    assert found == expected and 12 < len(set(found)) < len(pages)
