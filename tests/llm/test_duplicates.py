"""Exact, near and partial duplicates against brute force on small made-up texts."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.llm import decontaminate, exact_dedup, near_dedup, repeats
from parcelframe.llm.near_dedup import linked_in_block


def sentence(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_exact_groups_with_nulls_and_ties(documents):
    docs = documents({1: "a b", 2: None, 3: "", 4: "a b", 5: "A b", 6: "a b "})
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, "largest").collect()}
    assert found == {1: (4, 2, False), 4: (4, 2, True), 2: (3, 2, False), 3: (3, 2, True), 5: (5, 1, True), 6: (6, 1, True)}
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()) == [1, 2, 5, 6]
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.duplicate_groups(documents({1: "x"}).where("false")).count() == 0


def test_texts_with_equal_hash_stay_apart(documents):
    """A hash of the length alone makes different texts collide."""
    docs = documents({1: "ab", 2: "cd", 3: "ab", 4: "cd"})
    groups = exact_dedup.duplicate_groups(docs, hashed=lambda text: F.length(text))
    assert {r.doc_id: r.keep_id for r in groups.collect()} == {1: 1, 3: 1, 2: 2, 4: 2}


def test_near_groups_match_all_pairs(spark, documents):
    rng, texts = random.Random(5), {0: None, 1: "", 2: "one two", 3: "One two", 4: " \t"}
    for base in range(6):
        words = sentence(rng, 90)
        for _ in range(12):
            copy = [f"x{rng.random()}" if rng.random() < rng.choice([0, 0.01, 0.04, 0.1]) else w for w in words]
            texts[len(texts)] = " ".join(copy)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicate_groups(spark, documents(texts), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


def test_block_links_follow_chains():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (0, 5, 10, 15, 500)]
    links = linked_in_block(sets, 85)
    assert len(links) == 3 and {i for pair in links for i in pair} == {0, 1, 2, 3}


def test_large_candidate_group_is_spread_over_tasks(spark, documents):
    """One group of 1,000 texts in 50 blocks of 20: a task holds a few pairs of blocks, not the group many times."""
    texts = documents({i: f"made up text {i}" for i in range(1000)})
    groups = spark.range(1, 1000).selectExpr("id as doc_id", "0L as component_id")
    pairs = near_dedup.block_pairs(spark, texts, groups, words=3, block=20).drop("shingles").cache()
    assert pairs.select("low", "high").distinct().count() == 50 * 51 // 2
    assert pairs.groupBy("task").count().agg(F.max("count")).first()[0] <= 10 * 2 * 20


@pytest.mark.parametrize("many_forms", [2000, 1])
def test_repeats_match_brute_force(spark, documents, monkeypatch, many_forms):
    monkeypatch.setattr(repeats, "MANY_FORMS", many_forms)
    rng = random.Random(3)
    passage = " ".join(sentence(rng, 12))
    texts = {1: "é" * 90, 2: None, 3: "", 4: passage, 5: "Start " + passage + " end", 6: passage[:19], 7: "ab" * 40,
             8: " ".join(sentence(rng, 30)) + passage[5:40], 9: "row 1\n" * 12}
    length, where = 20, {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, d in data.items():
        for at in range(len(d) - length + 1):
            where.setdefault(d[at:at + length], []).append((i, at))
    gone = {i: [False] * len(d) for i, d in data.items()}
    for places in where.values():
        for i, at in places if len(places) > 1 else []:
            gone[i][at:at + length] = [True] * length
    for row in repeats.remove_repeats(spark, documents(texts), length).collect():
        lost = gone[row.doc_id]
        assert bytes(row.kept) == bytes(b for b, g in zip(data[row.doc_id], lost) if not g), row.doc_id
        assert (row.n_removed, row.n_spans) == (sum(lost), sum(g and not p for g, p in zip(lost, [False, *lost])))


def test_common_passage_is_not_compared_in_one_task(spark, documents, monkeypatch):
    """300 made-up texts around one passage: the phrases at its edges differ in every text."""
    rng, compare = random.Random(4), repeats.repeated_windows
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage = letters(60)

    def bounded(contents, counts, length):
        assert len(contents) <= 200, "too many phrases in one task"
        return compare(contents, counts, length)

    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    monkeypatch.setattr(repeats, "TASK_PHRASES", 50)
    monkeypatch.setattr(repeats, "MANY_FORMS", 20, raising=False)
    texts = {i: letters(40) + passage + letters(40) for i in range(300)}
    found = repeats.remove_repeats(spark, documents(texts), 30).collect()
    assert len(found) == 300 and all(passage.encode() not in bytes(r.kept) and r.n_removed >= 60 for r in found)


def test_benchmark_passages_with_replaced_words(spark, documents):
    rng = random.Random(9)
    item, other = sentence(rng, 30), sentence(rng, 20)
    changed = [w if k % 10 != 4 else "other" for k, w in enumerate(item)]
    docs = documents({1: " ".join(sentence(rng, 7) + changed), 2: " ".join(sentence(rng, 300)), 3: None,
                      4: "So: " + ", ".join(item[:13]).upper(), 5: " ".join(item[:6])})
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)], "item_id long, text string")
    found = decontaminate.overlapping_items(spark, docs, items).collect()
    assert {(r.doc_id, r.item_id, r.equal_words, r.doc_start) for r in found} == {(1, 7, 27, 7), (4, 7, 13, 1)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(spark, docs, items).collect()) == [2, 3, 5]


def test_short_benchmark_items_at_any_word(spark, documents):
    """Made-up items of 1 to 12 words, with every allowed choice of replaced words, at even and odd words."""
    rng, texts, expected = random.Random(2), {}, set()
    items = {n: [f"item{n}x{k}" for k in range(n)] for n in range(1, 13)}
    for n, item in items.items():
        for changed in range(n - math.ceil(n * 0.8) + 2):
            for places in combinations(range(n), changed):
                for before in (4, 5):
                    copy = ["other" if k in places else w for k, w in enumerate(item)]
                    if n - changed >= n * 0.8:
                        expected.add((len(texts), n, n - changed, before))
                    texts[len(texts)] = " ".join(sentence(rng, before) + copy + sentence(rng, 3))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontaminate.overlapping_items(spark, documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words, r.doc_start) for r in found} == expected
