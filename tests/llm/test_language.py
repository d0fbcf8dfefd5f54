"""Language identification on held-out texts of invented languages."""

import random

import numpy as np
import pytest

from ledgerlens.llm import language

SYLLABLES = {"aa": "ka lo mi tu re sa".split(), "bb": "sch ung ein ver ach öl".split(), "cc": "eau que ç lle ou oi".split()}


def text_in(lang, seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text_in(lang, n), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 40)] * 2
    rows += [(500, None, "aa"), (501, text_in("aa", 1), None), (502, "...", "zz")]
    return language.trained(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_texts_get_their_language(spark, model):
    texts = [(n, text_in(lang, 1000 + n, 1 + 40 * (n % 3)), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 30)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 ... 34 !", "und"), (103, text_in("bb", 7, 200_000), "bb"), (103, text_in("cc", 8), "cc")]
    docs = spark.createDataFrame([(n, t, "x", 0.5) for n, t, _ in texts + odd], "doc_id long, text string, lang_pred string, score double")
    found = language.with_language(docs.repartition(3), model).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found) == sorted((n, lang) for n, _, lang in texts + odd)
    assert all(0 <= r["score"] <= 1 and (r["score"] == 0) == (r["lang_pred"] == "und") for r in found)
    assert language.with_language(docs.where("false"), model).count() == 0


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "ka lo", None)], "doc_id long, text string, lang string")
    assert language.with_language(docs, language.trained(docs)).first()["lang_pred"] == language.UNKNOWN


def test_places_do_not_depend_on_how_a_text_is_read(monkeypatch):
    text, marked = "Été, l'eau -- qui ... 12 coule\n" * 20, []
    for piece in (1 << 20, 7):
        monkeypatch.setattr(language, "PIECE", piece)
        row = np.zeros(1 << language.PLACE_BITS)
        assert language.mark_sequences(text, row)
        marked.append(row)
    assert (marked[0] == marked[1]).all()
