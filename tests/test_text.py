"""Transcript cleaning, n-grams, intent, sentiment and TF-IDF on small texts
built here (the conversations are made up for the tests)."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import text as tx
from ledgerlens.operators import term_weights
from ledgerlens.plans import text


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")


# made-up conversation turns, including odd ones: NULL turn, NULL role,
# NULL text, accents, a no-break space and punctuation-glued labels
TURNS = [
    (1, 2, "customer", "I was CHARGED twice and I'm frustrated!"),
    (1, 1, "agent", "Hello, how can I help?"),
    (1, None, None, "Caller:thanks"),
    (2, 1, "customer", "My router is not working... I want to cancel"),
    (3, 1, "customer", "Get me a supervisor, café now"),
    (4, 1, "agent", None),
]


def test_transcript_assembly_and_cleaning_laws(spark):
    out = {r.conv_id: r for r in text.transcript_clean(turns(spark, TURNS)).collect()}
    assert out[1].transcript == ("agent: Hello, how can I help?\ncustomer: I was CHARGED twice and I'm "
                                 "frustrated!\nCaller:thanks")
    assert out[1].clean_text == "hello how can i help i was charged twice and i m frustrated thanks"
    assert out[3].clean_text == "get me a supervisor caf now"
    assert out[4].transcript == "" and out[4].clean_text == ""
    for r in out.values():
        assert re.fullmatch(r"([a-z]+( [a-z]+)*)?", r.clean_text)
    twice = spark.createDataFrame([(r.clean_text,) for r in out.values()], "t string").select(
        tx.clean_text(F.col("t")).alias("c"), "t").collect()
    assert all(r.c == r.t for r in twice)


def test_intent_and_sentiment_examples(spark):
    clean = text.transcript_clean(turns(spark, TURNS))
    intent = {r.conv_id: r.intent for r in text.transcript_intent(clean).collect()}
    assert intent == {1: "billing", 2: "cancellation", 3: "escalation", 4: "general"}
    senti = {r.conv_id: (r.pos_hits, r.neg_hits, r.sentiment) for r in text.transcript_sentiment(clean).collect()}
    assert senti[1] == (0, 1, -1.0)
    assert senti[2] == (0, 0, 0.0)


def test_bigrams_match_brute_force(spark):
    rows = [(i, 1, None, t) for i, t in enumerate(
        ["the big cat sat on the big mat", "big cat big cat", "a", "", "alpha beta gamma alpha beta"])]
    clean = text.transcript_clean(turns(spark, rows))
    got = [(r.ngram, r["count"]) for r in text.transcript_top_ngrams(clean, k=50).collect()]
    stop = set(tx.NGRAM_STOP_WORDS)
    counts = Counter()
    for _, _, _, t in rows:
        toks = [w for w in t.lower().split() if len(w) > 2 and w not in stop]
        counts.update(f"{a} {b}" for a, b in zip(toks, toks[1:]))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert got == want


def test_tfidf_matches_brute_force(spark):
    docs = ["Spark jobs shuffle data", "Spark joins shuffle rows and data", "Quiet lake"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    got = {(r.doc_id, r.term): r.weight for r in text.document_tfidf(df).collect()}
    stop = set(text.english_stop_words())
    terms = []
    for d in docs:
        toks = [w for w in re.findall(r"\b\w\w+\b", d.lower()) if w not in stop]
        terms.append(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    n = len(docs)
    dfreq = Counter(t for ts in terms for t in set(ts))
    for i, ts in enumerate(terms):
        tf = Counter(ts)
        w = {t: c * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            assert got[(i, t)] == pytest.approx(v / norm)
    assert len(got) == sum(len(set(ts)) for ts in terms)


def test_tfidf_moves_no_document_term_rows(spark, monkeypatch):
    """Documents in many blocks get the weights that the terms' joins give, with equal and missing ids."""
    monkeypatch.setattr(term_weights, "BLOCK_CHARS", 40)
    rows = [(i % 25, f"Spark job{i % 7} shuffles rows{i % 3}, rows and Données {i}") for i in range(60)]
    df = spark.createDataFrame([*rows, (None, "spark rows"), (90, None), (91, "the of")], "doc_id bigint, text string")
    blocks, joined = text.document_tfidf(df), text.document_tfidf(df, max_features=10_000)
    assert blocks.dtypes == joined.dtypes
    got, want = ({(r.doc_id, r.term): (r.tf, r.idf, r.weight) for r in found.collect()} for found in (blocks, joined))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert "hashpartitioning(term" not in blocks._jdf.queryExecution().toString()


def test_quality_classifier_beats_chance_on_held_out_labels(spark):
    good = ["clear helpful guide explains the steps well", "detailed accurate reference with examples",
            "well written tutorial explains concepts clearly"]
    bad = ["buy cheap pills now click here", "win money fast click link now", "free prize click now cheap"]
    rows, labels = [(500, None)], []
    for i in range(120):
        src = good if i % 2 == 0 else bad
        rows.append((i, f"{src[i % 3]} {src[(i + 1) % 3]}"))
        if i < 90:
            labels.append((i, 1 if i % 2 == 0 else 0, 0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    lab = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    pred = text.document_quality_classifier(docs, lab).collect()
    assert len(pred) == 31
    pred = [r for r in pred if r.doc_id != 500]
    acc = sum(1 for r in pred if r.predicted_quality == (1 if r.doc_id % 2 == 0 else 0)) / len(pred)
    assert acc >= 0.9
    assert all(abs(r.prob_0 + r.prob_1 - 1) < 1e-9 for r in pred)
