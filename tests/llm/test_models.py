"""Token storage, packing, token counts and the fitted models on small made-up texts."""

import math
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from parcelframe.llm import language_model, packing, quality, token_count, token_store, toxicity
from parcelframe.llm.language_model import EliasFano
from parcelframe.llm.tokens import TextEncoder

ODD = {3: "a  b", 1: None, 2: "", 9: "x" * 3000, 4: " lead and trail ", 7: "it's\n new,\tok 12 é漢 " * 300, 5: "one two one two"}


def test_encoder_equals_the_tokenizer(vocabulary):
    encoder, rng = TextEncoder(vocabulary, max_words=50), random.Random(1)
    parts = [" ", " ", "a", "it", "'s", "\n", "\t", " ", "1", ".", "é", "漢", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    for at in range(0, 3000, 100):
        for text, ids in zip(texts[at:at + 100], encoder.encode(texts[at:at + 100])):
            assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0], text


def test_token_store_round_trip(spark, documents, vocabulary):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    token_store.write_token_store(documents(ODD), path, vocabulary)
    rows, start = token_store.read_token_store(spark, path).orderBy("doc_id").collect(), 0
    encoder = TextEncoder(vocabulary)
    assert [r.doc_id for r in rows] == sorted(ODD)
    for row in rows:
        assert row.ids == encoder.encode([ODD[row.doc_id]])[0].tolist() and (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens


def test_packing_keeps_every_token_once(documents, vocabulary):
    rows = packing.pack_documents(documents(ODD), vocabulary, capacity=64).collect()
    encoder = TextEncoder(vocabulary)
    for i, text in ODD.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == encoder.encode([text])[0].tobytes()
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64


def test_first_fit_decreasing_against_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 60, 200)
    bins, free = [0] * 200, [60] * 200
    for i in np.argsort(-lengths, kind="stable"):
        bins[i] = next(b for b in range(200) if free[b] >= lengths[i])
        free[bins[i]] -= lengths[i]
    assert packing.first_fit_decreasing(lengths, 60)[0].tolist() == bins


def test_prefix_counts_are_best_segmentations():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "aba": -6.0, "ba": -3.1}
    counter = token_count.PrefixCounter(scores)

    def best(word):
        options = [(best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] + 1) for n in range(1, 4) if len(word) >= n and word[-n:] in scores]
        return max(options) if word else (0.0, 0)

    words = ["".join(random.Random(k).choices("ab", k=k % 9 + 1)) for k in range(60)]
    assert counter.count([" ".join(words), None, "é"]) == [(60, sum(best("▁" + w)[1] for w in words)), (0, 0), (1, 3)]


def test_elias_fano_returns_the_sequence():
    values = np.cumsum(np.random.default_rng(1).integers(0, 90, 1000))
    assert (EliasFano(values)[np.arange(1000)] == values).all()


def test_language_model_base_score_and_gain(spark, documents):
    texts = {i: " ".join(random.Random(i % 10).choices(["The", "cat", "sat", "on", "a", "mat"], k=40)) for i in range(60)} | {60: None, 61: "new"}
    rows = {r.doc_id: r for r in language_model.score_texts(spark, documents(texts), F.col("doc_id") < 50).collect()}
    train = [w for i in range(50) for w in [*texts[i].lower().split(), "."]]
    base = sum(math.log10((train.count(w) + 0.1) / (len(train) + 0.8)) for w in [*texts[55].lower().split(), "."])
    assert abs(rows[55].base_score - base) < 1e-6 and rows[55].score > base
    assert (rows[60].n_tokens, rows[60].n_known, rows[61].n_tokens, rows[61].n_known) == (1, 1, 2, 1)


def test_automaton_finds_terms_within_one_edit():
    automaton = toxicity.LexiconAutomaton(["clown$", "vequ", "bad$"])
    words = {"clown": 0, "clowm": 1, "clwn": 1, "cclown": 1, "clowns": 1, "clo": 2, "vequanto": 0, "vexu": 2, "bad": 0, "bed": 2, "crown": 1, "brown": 2}
    assert {w: automaton.edits(w) for w in words} == words


def test_quotation_weighs_less_than_abuse():
    strengths = toxicity.ToxicityModel(["clown$"]).strengths()
    abuse, quote = (toxicity.evidence(t, strengths)[0] for t in ("you clown go away", 'he wrote "you clown" to her'))
    assert abuse == 1 and quote < 0.5


def test_classifiers_on_held_out_rows(spark, documents):
    rng, texts, labels = random.Random(4), {}, []
    for i in range(600):
        words, bad = [f"w{rng.randrange(400)}" for _ in range(30)], i % 4 == 0
        texts[i] = " ".join([*words, "you", "rotter"] if bad else words) + ("!!! ### $$$ " * 5 if i % 3 == 0 else "")
        labels.append((i, int(i % 3 != 0), int(bad)))
    docs, labels = documents(texts | {600: None}), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for name, scores in (("toxic", toxicity.score_toxicity(docs, toxicity.fit_toxicity(spark, docs, labels))),
                         ("quality", quality.score_quality(docs, quality.fit_quality(spark, docs, labels)))):
        assert scores.count() == 601
        held = scores.where("held_out").join(labels, "doc_id").select("predicted", name).toPandas()
        assert len(held) > 50 and (held["predicted"] == held[name]).mean() > 0.95, name
    empty = labels.where("false")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(spark, docs, empty)).where("predicted = 1").count() == 0
    assert quality.score_quality(docs, quality.fit_quality(spark, docs, empty)).where("score = 0.5").count() == 601
