"""Text-cleaning expressions and word lists for conversation analysis.

All cleaning is native regular-expression work on the JVM; patterns use
``(?U)`` so that white space and word boundaries follow Unicode rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speaker labels removed from transcripts before analysis.
SPEAKER_LABELS = ["agent", "customer", "rep", "caller"]

# Stop words dropped before forming n-grams.
NGRAM_STOP_WORDS = ["i", "you", "we", "the", "a", "an", "is", "it", "to", "and", "that", "this",
                    "of", "in", "for", "my", "your", "on", "at", "with", "can", "was", "are",
                    "have", "do", "be", "so", "just"]

# Intent rules, first match wins: (intent, keywords matched as substrings).
INTENT_RULES = [
    ("escalation", ["supervisor", "manager", "escalate", "unacceptable", "complaint"]),
    ("cancellation", ["cancel", "cancellation", "close account", "stop service", "end my plan"]),
    ("billing", ["charge", "invoice", "bill", "payment", "refund", "overcharged"]),
    ("technical", ["not working", "error", "broken", "outage", "can't connect", "issue with"]),
]
DEFAULT_INTENT = "general"

# Sentiment lexicon.
POSITIVE_WORDS = ["great", "excellent", "helpful", "thank", "resolved", "happy", "appreciate",
                  "wonderful", "perfect", "love"]
NEGATIVE_WORDS = ["terrible", "awful", "frustrated", "angry", "unacceptable", "worst",
                  "disappointed", "hate", "useless", "ridiculous"]


def clean_text(c: Column, labels=SPEAKER_LABELS) -> Column:
    """Lower-case, drop speaker labels, keep only a-z, collapse white space, trim."""
    low = F.lower(c)
    no_labels = F.regexp_replace(low, r"(?U)\b(" + "|".join(labels) + r")\s*:", " ")
    letters = F.regexp_replace(no_labels, r"(?U)[^a-z\s]", " ")
    return F.trim(F.regexp_replace(letters, r"(?U)\s+", " "))


def tokens(clean: Column) -> Column:
    """Space-separated tokens of cleaned text (empty text gives no tokens)."""
    return F.filter(F.split(clean, " "), lambda t: t != "")


def bigrams(toks: Column) -> Column:
    """Adjacent token pairs joined by a space; fewer than two tokens gives none.

    Pairs the array with itself shifted by one (``zip_with``), so the token
    expression is evaluated a fixed number of times rather than once per
    element.
    """
    pairs = F.zip_with(toks, F.slice(toks, F.lit(2), F.greatest(F.size(toks), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.filter(pairs, lambda p: p.isNotNull())


def intent(text: Column, rules=INTENT_RULES, default: str = DEFAULT_INTENT) -> Column:
    """First rule with any keyword contained in the lower-cased text."""
    low = F.lower(text)
    out = None
    for name, words in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise(default)


def lexicon_hits(toks: Column, words: list[str]) -> Column:
    """How many of ``words`` appear among the distinct tokens."""
    return F.size(F.array_intersect(F.array_distinct(toks), F.array(*[F.lit(w) for w in words]))).cast("int")
