"""Periodic runs against a search over all periods, on made-up words."""

import random

import pytest

from parcelframe.llm.periodic import find_periodic_runs, run_digests, text_runs


def all_runs(words, shortest=12):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j + q - i >= shortest:
                runs.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, q, b) for (a, b), q in runs.items())


def thue_morse(n):
    return [b"ab"[i.bit_count() % 2:][:1] for i in range(n)]


def fibonacci(n):
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_search_over_all_periods(seed):
    rng, texts = random.Random(seed), [thue_morse(600), fibonacci(400), [b"a"] * 300, []]
    for _ in range(12):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.choice([1, 11, 12, 13, 40, 150]))]
        start, period = rng.randrange(len(words)), rng.randint(1, 20)
        texts.append(words[:start] + [words[start + k % min(period, len(words) - start)] for k in range(len(words))])
    found = [[] for _ in texts]
    for text, start, end, period in zip(*(x.tolist() for x in text_runs(texts))):
        found[text].append((start, period, end))
    assert found == [all_runs(words) for words in texts]


def test_collapsed_texts_and_odd_rows(spark, documents):
    docs = documents({1: "x " + "no go " * 9 + "end", 2: None, 3: " \t\n", 4: "a  b"})
    rows = {r.doc_id: r for r in find_periodic_runs(docs.union(docs.where("doc_id = 1"))).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(1, 18, 2)] and rows[1].collapsed == "x no go end"
    assert [(rows[i].n_words, rows[i].runs, rows[i].collapsed) for i in (2, 3, 4)] == [(0, [], ""), (0, [], ""), (2, [], "a b")]
    digests = {r.doc_id: r for r in run_digests(find_periodic_runs(docs)).collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 18, 2, 9000) and tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert find_periodic_runs(docs.where("false")).count() == 0
