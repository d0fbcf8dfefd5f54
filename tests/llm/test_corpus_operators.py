"""The corpus operators against brute force, exact round trips and held-out
labels, on small invented texts with odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

import corpus_pipeline
from ledgerlens.llm import (
    decontaminate,
    line_quality,
    line_runs,
    mixing,
    quality_rules,
    secrets,
    sharding,
    simhash,
    token_store,
    unigram_counts,
)
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, shard string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def invented_words(n, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 8))) for _ in range(n)]


PASSAGE = " ".join(invented_words(60, 99))
TEXTS = [
    None, "", " \n\t", "one", "Éa ñu. É H\u0331a. J\u030C T\u0308 W\u030A Y\u030A",
    " ".join(invented_words(80, 1)) + ".", " ".join(invented_words(80, 1)) + ".",
    " ".join(invented_words(80, 1)) + " more.", "start of a\n" + PASSAGE + "\nend", "other\n" + PASSAGE + "\nlast line",
    "la la la " * 40, "x" * 5000, " ".join(invented_words(20_000, 2)), "á <|endoftext|> Don't, 1999.!", "same\nsame\nsame",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts; two columns have names that the operators use themselves."""
    rows = [(n, t, "en", f"s{n % 3}" if n % 5 else None, len(t or ""), "clash", "clash") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(
        [(1, PASSAGE), (2, "one"), (3, None), (4, "..."), (5, PASSAGE)], "item_id long, text string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_token_store_round_trip_and_random_access(spark, docs, empty, tmp_path):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_store.write_store(docs, str(tmp_path / "a"), file)
    found = by_id(token_store.read_documents(spark.read.parquet(str(tmp_path / "a"))))
    start = 0
    for n, encoding in enumerate(Tokenizer.from_file(file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)):
        ids = np.array([*encoding.ids, token_store.END_ID], "<u4")
        assert tuple(found[n])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_store(empty, str(tmp_path / "b"), file)
    assert token_store.read_documents(spark.read.parquet(str(tmp_path / "b"))).count() == 0
    ids = np.random.default_rng(0).choice([3, 255, 256, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    codes = token_store.Codes(token_store.encode_codes(ids))
    assert [codes[n] for n in range(len(ids))] == ids.tolist()
    assert all((codes.slice(a, b) == ids[a:b]).all() for a, b in ((0, 5000), (7, 7), (511, 1025), (4999, 5000)))


def test_quality_measurements_equal_a_direct_count(docs, empty):
    ledger = quality_rules.stored_ledger(docs)
    for n, row in by_id(ledger).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[n] or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(hit))
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {5, 6, 7, 8, 9, 12}
    table = {r["rule"]: r for r in quality_rules.ablation(ledger).collect()}
    assert table["few_words"]["failing"] == 8 and table["few_words"]["kept"] == 6
    assert quality_rules.keep_passing(empty).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark, docs, empty):
    rows = [(n, f"copy {n % 2}" if n % 3 == 0 else " ".join(invented_words(n % 50, n))) for n in range(3000)]
    table = sharding.shard_table(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    total = table.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() < 1.02 * total.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in table.groupby("shard")["slot"])
    assert sharding.sharded(docs).columns == docs.columns
    assert sharding.sharded(docs).count() == len(TEXTS) and sharding.shard_table(empty).count() == 0


def test_repeated_runs_of_lines_go_and_the_first_stays(docs, empty):
    found = by_id(line_runs.without_repeated_runs(docs))
    assert PASSAGE in found[8]["text"] and found[9]["text"] == "other\nlast line" and found[9]["removed_lines"] == 1
    assert found[5]["text"] == TEXTS[5] and found[6]["text"] == "" and found[7]["text"] == TEXTS[7]
    assert all(found[n]["text"] == TEXTS[n] for n in (0, 1, 2, 3, 10, 12, 14))
    assert line_runs.without_repeated_runs(empty).count() == 0


def test_close_words_share_a_codeword():
    table, used = simhash.error_patterns()
    assert sorted(set(used)) == [1, 6]
    rng = np.random.default_rng(0)
    prints = rng.integers(-2**63, 2**63 - 1, 300)
    flips = np.array([1 << int(a) | 1 << int(b) for a, b in rng.integers(0, 63, (300, 2))])
    keys = [simhash.lookup_keys(p, table, used) for p in (prints, prints ^ flips)]
    assert all(set(keys[0][0][keys[0][1] == n]) & set(keys[1][0][keys[1][1] == n]) for n in range(300))


def test_near_duplicate_groups_and_components(spark, docs, empty):
    groups = {n: row["component_id"] for n, row in by_id(simhash.near_duplicate_groups(docs)).items()}
    assert groups[5] == groups[6] == 5 and groups[0] == groups[1] == groups[2] == 0 and groups[12] == 12
    kept = simhash.keep_one_of_each_group(docs.union(docs))
    assert kept.count() == len(set(groups.values())) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0
    chain = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == {**{n: 0 for n in range(1, 41)}, 60: 50}


@pytest.mark.parametrize("doc_id", [None, 7])
def test_unrelated_texts_with_no_id_or_one_id_stay_apart(spark, doc_id):
    texts = [" ".join(invented_words(80, 200 + n)) for n in range(20)]
    rows = [(doc_id, t) for t in [*texts, *texts[:3], None, ""]] + [(3, texts[4]), (9, texts[5])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r["text"] for r in kept if r["text"]) == sorted(texts) and len(kept) == 21
    ids = {r["text"]: r["doc_id"] for r in kept}
    assert ids[texts[4]] == 3 and ids[texts[5]] == (doc_id or 9) and ids[texts[6]] == doc_id


def test_unigram_counts_equal_the_tokenizer_library(docs, empty):
    scores = unigram_counts.learned_scores(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    least = min(scores.values())
    pieces = [("<unk>", least)] + [(f"<0x{b:02X}>", least) for b in range(256)] + list(scores.items())
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    for n, row in by_id(unigram_counts.token_counts(docs, scores)).items():
        words = (TEXTS[n] or "").encode().split()
        assert row["n_tokens"] == sum(len(library.encode("▁" + w.decode()).ids) for w in words)
    assert unigram_counts.token_counts(empty, scores).count() == 0


def test_piece_probabilities_come_from_all_texts(spark):
    texts = spark.range(5000).selectExpr("concat('the ', id) AS text")
    scores = unigram_counts.learned_scores(texts, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    # against a piece that does not occur; every piece counts once more than it occurs
    assert np.exp(scores["▁the"] - min(scores.values())) == pytest.approx(5001)


def test_mix_meets_its_targets(spark, docs, empty):
    rows = [(n, "w " * (n % 40), None if n % 7 == 0 else "big" if n % 2 else f"s{n % 3}") for n in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    table = mixing.mix_decisions(frame).toPandas()
    sources = table.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources["taken"] - sources["target"]) <= 40).all()
    assert sources["target"].sum() == pytest.approx(table["size"].sum()) and (table["taken"] <= 3 * table["size"]).all()
    words = mixing.mixed(frame).selectExpr("sum(regexp_count(text, 'w'))").first()[0]
    assert words == table["taken"].sum()
    assert mixing.mixed(docs).columns == docs.columns and mixing.mix_decisions(empty).count() == 0


def test_line_model_tells_junk_on_held_out_documents(spark, docs, empty):
    # made-up junk: symbols after every word
    rows = [(n, "\n".join(" ".join(w + "###" * (n % 4 == 0) for w in invented_words(12, 100 * n + k)) for k in range(4)))
            for n in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 != 0)) for n in range(400)] + [(401, None)], "doc_id long, quality int")
    model = line_quality.trained(frame, labels, sample=200)
    assert all((row["score"] >= 0.3) == (n % 4 != 0) for n, row in by_id(line_quality.quality_scores(frame, model)).items())
    assert all(0 <= row["score"] <= 1 for row in line_quality.quality_scores(docs, model).collect())
    untrained = line_quality.trained(frame, labels.where("false"))
    assert {row["score"] for row in line_quality.quality_scores(docs, untrained).collect()} == {0.5}
    assert line_quality.quality_scores(empty, model).count() == 0


def test_secrets_are_found_where_full_search_finds_them(spark, empty):
    # credentials made up for the test
    texts = ['é PassWord = "hunter2hunter2"', "token: abc", "x AKIA" + "Q7" * 8 + " y", "ab" * 12, None, "", "api_key:=", "apikey='k1k1k1k1'",
             "-----BEGIN RSA PRIVATE KEY-----", "db://me:pw@host", "the secret token:abcdefgh",
             "x" * 300_000 + " db://me:pw@host"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for n, row in by_id(secrets.find_secrets(frame)).items():
        expected = sorted((m.start(rule.span), k, m.end(rule.span)) for k, rule in enumerate(secrets.RULES)
                          for m in re.finditer(rule.pattern, texts[n] or "", re.ASCII) if len(m[rule.group]) >= rule.shortest)
        assert [(s["start"], s["kind"], s["end"]) for s in row["spans"]] == [(a, secrets.RULES[k].name, b) for a, k, b in expected]
    assert secrets.trigram_query("[0-9a-f]{24,}") == [] and secrets.trigram_query("AKIA[A-Z]+") == [[{b"aki", b"kia"}]]
    assert secrets.find_secrets(empty).count() == 0


def test_web_tokens_inside_longer_runs_are_found_in_linear_time(spark):
    # tokens made up for the test
    head, body = "eyJ" + "a" * 12, "eyJ" + "b" * 12
    texts = [f"x {head}.{body}.sig y", f"auth-{head}.{body}.s", f"{head}.{body}.", f"{head}.eyJshort.s", f"eyJa.{head}.{body}.s",
             "eyJ" * 200_000, "eyJ" * 200_000 + ".eyJ", "eyJ" * 50_000 + f".{body}.s"]
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert {n: [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == "web_token"] for n, row in found.items()} == {
        0: [(2, 37)], 1: [(5, 38)], 2: [], 3: [], 4: [(5, 38)], 5: [], 6: [], 7: [(0, 150_018)]}


def test_copies_of_one_row_are_spread_and_other_copies_stay_together(spark):
    rows = [(n, " ".join(invented_words(40, n))) for n in range(3000)] + [(7, "the same row " * 20)] * 1500
    rows += [(10_000 + n, f"group {n % 5} " * 15) for n in range(500)]
    table = sharding.shard_table(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 8).toPandas()
    total = table.groupby("shard")["size"].sum()
    assert len(total) == 8 and total.max() < 1.02 * total.min()
    assert (table[table["doc_id"] >= 10_000].groupby("text_crc32")["shard"].nunique() == 1).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in table.groupby("shard")["slot"])


def test_lines_that_recur_in_one_text_are_compared_once(spark):
    block = [" ".join(invented_words(9, n)) for n in range(3)]
    texts = ["\n".join([block[0]] * 12_000), "\n".join(block * 4000), "\n".join(["start", *block * 3, "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = line_runs.fingerprints(line_runs.lines_of(docs)).where("back is not null").select("doc", "back").distinct().count()
    assert pairs == len(texts)
    kept = by_id(line_runs.without_repeated_runs(docs))
    assert kept[0]["text"] == block[0] and kept[1]["text"].count("\n") < 6 and kept[2]["text"] == "start\nend"


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 3000), 0)
    phrases = rng.integers(1, 5, (50, 4))
    index = FMIndex(text)
    rows, low, high = index.search(phrases, np.full(50, 4))
    found = {int(r): sorted(index.locate(np.arange(a, b)).tolist()) for r, a, b in zip(rows, low, high, strict=True)}
    windows = np.lib.stride_tricks.sliding_window_view(text, 4)
    expected = {n: np.flatnonzero((windows == p).all(axis=1)).tolist() for n, p in enumerate(phrases)}
    assert found == {n: places for n, places in expected.items() if places}


def test_benchmark_passages_are_found_and_cut(docs, items, empty, monkeypatch):
    found = by_id(decontaminate.contamination(docs, items))
    assert {n for n, row in found.items() if row["spans"]} == {3, 8, 9}
    assert found[8]["items"] == ["1", "5"] and tuple(found[8]["spans"][0]) == (3, 63)
    clean = by_id(decontaminate.decontaminated(docs, items))
    assert clean[8]["text"] == "start of a\n\nend" and clean[3]["text"] == "" and clean[8]["n_chars"] == 15
    assert all(clean[n]["text"] == t for n, t in enumerate(TEXTS) if n not in (3, 8, 9))
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 25)
    assert by_id(decontaminate.contamination(docs, items)) == found
    assert decontaminate.contamination(docs, items.where("false")).where("size(spans) > 0").count() == 0
    assert decontaminate.contamination(empty, items).count() == 0
    nameless = by_id(decontaminate.contamination(docs, items.where("item_id = 1").selectExpr("CAST(NULL AS LONG) AS item_id", "text")))
    assert nameless[8]["spans"] == found[8]["spans"] and nameless[8]["items"] == []


def test_cutting_does_not_depend_on_the_blocks(spark, monkeypatch):
    words = invented_words(80, 5)
    phrases = [words[n:n + 10] for n in range(0, 80, 10)]
    overlapping = [words[n:n + 10] for n in range(5, 70, 10)]
    items = spark.createDataFrame([(n, " ".join(p)) for n, p in enumerate(phrases + overlapping)], "item_id long, text string")
    texts = [" ".join(["before", *a[:5], *b, *a[5:], "after"]) for a in phrases for b in phrases if a != b]
    texts += [" ".join(["before", *words, "after"]), "before  after", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 40)
    found = by_id(decontaminate.decontaminated(docs, items))
    assert len(found) == len(texts) and found[len(texts) - 1]["text"] is None
    assert {" ".join(row["text"].split()) for n, row in found.items() if n < len(texts) - 1} == {"before after"}


def test_pipeline_keeps_columns_until_the_last_stage(spark, docs, items, tmp_path):
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.drop("shard").write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.drop("shard").columns, "shard"]
    assert {r["doc_id"] for r in result.collect()} <= {5, 7, 8, 9, 12}
