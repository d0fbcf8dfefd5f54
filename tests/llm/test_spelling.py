"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from ledgerlens.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def expected_forms(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= 2 * counts[w]}
    rows = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (n, len(near[word]), form.get(word), counts.get(form.get(word)), root)
    return rows


def test_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    # few letters, so that many words are near and edits fall into repeated letters
    counts = Counter({"".join(rng.choices("abé", k=rng.randint(5, 9))): rng.choice([3, 4, 5, 8, 16, 40, 90]) for _ in range(900)})
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_forms(words).collect()}
    assert found == expected_forms(counts)
    assert max(n for _, n, *_ in found.values()) > 3 and any(form and form != root for _, _, form, _, root in found.values())
    assert spelling.spelling_forms(words.where("false")).count() == 0


def test_words_are_runs_of_latin_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 1)
    texts = ["Hello hello,HELLO2world", "hello École école\nécole École", None, "", "abcd abcd abcd", "λόγος λόγος λόγος", "largest " * 40_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(2)
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    # only A-Z are folded, so the words with É and é stay apart, and both are too rare
    assert found == {"hello": 4, "largest": 40_000}


def test_words_do_not_go_through_the_driver(spark):
    # Spark knows the size of this table, and it is small enough to be sent to all tasks
    words = spark.range(1000).selectExpr("concat('word', id) AS word")
    plan = spelling.near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
