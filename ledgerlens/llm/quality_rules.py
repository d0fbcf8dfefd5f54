"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the
measurements and one bit per failed rule, so a policy (a named set of rules)
is a bit mask, and changing it or asking what each rule costs never reads the
texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import BLANKS, staged, whole_text

SYMBOLS = "#*$%&|<>"

# Rules in the order of their bits; each is true for a failing document.
# Products of whole numbers instead of ratios keep them exact.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "capitals": "100 * n_capital_words > 40 * n_words",
}

# Named rule sets. Earlier versions stay, so that old decisions can be
# repeated from a stored ledger.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _pairwise(values: Column, offset: int, combine) -> Column:
    """Combine each element with the one ``offset`` places on, where there is one."""
    rest = F.slice(values, F.lit(1 + offset), F.greatest(F.size(values) - offset, F.lit(0)))
    return F.slice(F.zip_with(values, rest, combine), F.lit(1), F.size(rest))


def _repeated_positions(windows: Column) -> Column:
    """Positions, in order, of the values that occur more than once.

    ``windows`` holds (value, position) structs in sorted order, so equal
    values are neighbours.
    """
    same = _pairwise(windows, 1, lambda a, b: F.when(a["value"] == b["value"], F.array(a["place"], b["place"])))
    return F.array_sort(F.array_distinct(F.flatten(F.array_compact(same))))


def measured(docs: DataFrame, window: int = 3) -> DataFrame:
    """``doc_id`` and the measurements that the rules read.

    NULL, empty and blank texts measure 0 throughout. ``n_repeat_words``
    counts the words inside word windows that occur at least twice in the
    text, the first occurrence included.
    """
    text = docs.select("doc_id", whole_text().alias("text"))
    split = text.select(
        "doc_id",
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.array_remove(F.split("text", BLANKS), "").alias("words"))
    hashed = split.select(
        "doc_id", "n_symbols", "n_capital_words",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("n_words", F.size("hashes").cast("long"))
    for step in range(1, window):
        name = f"windows_{step}"
        before = "hashes" if step == 1 else f"windows_{step - 1}"
        rest = F.slice("hashes", F.lit(1 + step), F.greatest(F.size("hashes") - step, F.lit(0)))
        joined = F.zip_with(before, rest, lambda a, b: F.xxhash64(a, b))
        windows = windows.withColumn(name, F.slice(joined, F.lit(1), F.size(rest)))
    last = f"windows_{window - 1}" if window > 1 else "hashes"
    placed = windows.withColumn("placed", F.sort_array(F.transform(
        last, lambda value, place: F.struct(value.alias("value"), place.alias("place")))))
    repeats = placed.withColumn("repeats", _repeated_positions(F.col("placed")))
    gaps = _pairwise(F.col("repeats"), 1, lambda a, b: F.least(b - a, F.lit(window)))
    covered = F.when(F.size("repeats") > 0, F.aggregate(gaps, F.lit(window), lambda total, gap: total + gap))
    return repeats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_capital_words")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements of every document and ``failed``, one bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)) for n, rule in enumerate(RULES.values())]
    return measured(docs).withColumn("failed", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str = "v1") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy rejects, alone and together with others.

    Returns ``rule``, ``failing`` (documents that fail it), ``only`` (that
    would be kept without it) and ``kept`` (that the whole policy keeps). The
    ledger is first counted by distinct failure bits, a table that has at
    most two to the power of the number of rules rows at any input size.
    """
    names = list(RULES)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]))
    each = counts.select("failed", "count", F.explode(rules).alias("r")).select("failed", "count", "r.*")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return each.groupBy("rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        total(F.col("failed") == F.col("bit")).alias("only"),
        total(F.col("failed") == 0).alias("kept"))


def stored_ledger(docs: DataFrame) -> DataFrame:
    """The ledger, written to the shared folder for policies to read."""
    return staged(rule_ledger(docs), "rule-ledger")


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    The measurements are taken beside the row, so that documents with
    repeated or NULL ids are judged one by one.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), docs["text"].alias("text"))
    # The task number is not deterministic, so the filter stays above it. Moved
    # below, it would repeat every measurement for each rule that reads it.
    judged = rule_ledger(whole).withColumn("task", F.spark_partition_id())
    return judged.where(passes(policy) & (F.col("task") >= 0)).select("doc_id.*")
