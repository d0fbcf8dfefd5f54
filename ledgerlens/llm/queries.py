"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder of Parquet tables, runs one
operator over the whole table ``documents`` and returns a compact digest of
its result, one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontaminate,
    language,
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
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failure bits and the current policy's verdict."""
    ledger = quality_rules.stored_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes().alias("kept"), "failed")


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    table = sharding.shard_table(read_table(spark, folder, "documents"))
    return table.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with target weights takes of every document."""
    return mixing.mix_decisions(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that every document has in common with them."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and describe them from the files."""
    path = scratch_path(spark, "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(read_table(spark, folder, "documents"), path, file)
    return token_store.read_documents(spark.read.parquet(path))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    base = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = line_quality.trained(docs, read_table(spark, folder, "labels"))
    held_out = line_quality.fold_of(F.col("doc_id")) == 0
    return line_quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All texts without runs of lines that occur in earlier documents."""
    kept = line_runs.without_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "text", "removed_lines")


def unigram_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    return unigram_counts.token_counts(docs, unigram_counts.learned_scores(docs, file))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = language.fold_of(F.col("doc_id")) == 0
    found = language.with_language(docs, language.trained(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
