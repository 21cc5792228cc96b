"""Links between the tokens of two tokenizers against a plain comparison of their ends, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from parcelframe.llm.align import PIECES_FILE, Aligner, aligned_tokens, link_report
from parcelframe.llm.corpus import tokenizer_file


@pytest.fixture(scope="module")
def pieces():
    return tokenizer_file(PIECES_FILE)


def groups_of(text, aligner, model):
    """Groups of a and b tokens that end together, or None where the tokens don't spell the text."""
    ids = aligner.a.tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    spelled = [[v.join([i]).tobytes() for i in side] for v, side in zip((aligner.a_bytes, aligner.b_bytes), ids)]
    if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
        return None
    ends = [[len(b"".join(s[:k + 1])) for k in range(len(s))] for s in spelled]
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        a_next, b_next = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][a:a_next], ids[1][b:b_next]))
        a, b = a_next, b_next
    return groups


def test_links_equal_a_plain_comparison(spark, documents, vocabulary, pieces):
    rng, aligner, model = random.Random(3), Aligner(vocabulary, pieces), SentencePieceProcessor(model_file=pieces)
    parts = [" ", " ", "a", "it", "'s", "\n", "\t", "1", ".", "é", "漢", "<|endoftext|>", "<s>", "　", "▁", "x" * 90, "<0x41>", "hello"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(14))) for i in range(400)} | {400: None, 401: "unbelievable words " * 900}
    groups = {i: groups_of(t or "", aligner, model) for i, t in texts.items()}
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g or [])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    rows = link_report(spark, documents(texts), vocabulary, pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        g = groups[row.doc_id] or []
        links = [(a[-1], b[-1]) for a, b in g]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(counts[p] == most[p[1]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if g else "")


def test_cuts_repeated_ids_and_empty_tables(spark, documents, vocabulary, pieces):
    docs = documents({1: "hello hello"})
    rows = aligned_tokens(docs.union(docs), vocabulary, pieces).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].a_cuts[-1] == len(rows[0].a_ids) and rows[0].b_cuts[-1] == len(rows[0].b_ids)
    assert link_report(spark, docs.union(docs), vocabulary, pieces).count() == 2
    assert link_report(spark, docs.where("false"), vocabulary, pieces).count() == 0
