"""Conversation transcripts and document text analysis.

Transcripts are assembled per conversation (a group is one conversation's
turns), cleaned with native regular expressions, and analysed as corpus
jobs: n-gram counts are exploded and aggregated, intent and sentiment are
per-row expressions. TF-IDF is computed in blocks of documents, which exchange
only term frequencies; the classifier is an MLlib pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import text as tx
from ledgerlens.functions.exprs import rnd
from ledgerlens.operators.term_weights import term_weights
from ledgerlens.sources.tables import attach_row, read_table


def transcript_clean(turns: DataFrame) -> DataFrame:
    """One transcript per conversation ("role: text" turns joined by newlines)
    and its cleaned form. A conversation without text gets empty strings."""
    line = F.when(F.col("role").isNull(), F.col("text")).otherwise(
        F.concat(F.col("role"), F.lit(": "), F.col("text")))
    key = F.struct(F.col("turn").isNull().alias("a"), F.col("turn").alias("b"), F.col("role").alias("c"),
                   F.col("text").alias("d"), line.alias("line"))
    agg = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(), key))).alias("__t"))
    transcript = F.array_join(F.transform("__t", lambda s: s["line"]), "\n")
    out = agg.select("conv_id", transcript.alias("transcript"))
    return out.withColumn("clean_text", tx.clean_text(F.col("transcript")))


def transcript_top_ngrams(clean: DataFrame, k: int = 20, stop_words=tx.NGRAM_STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent bigrams after stop words and short tokens are removed."""
    toks = F.filter(tx.tokens(F.col("clean_text")),
                    lambda t: (F.length(t) > 2) & ~t.isin(*stop_words))
    grams = clean.select(F.explode(tx.bigrams(toks)).alias("ngram"))
    counts = grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("ngram")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ngram", "count")


def transcript_intent(clean: DataFrame) -> DataFrame:
    """Rule-based intent per conversation from the raw transcript."""
    return clean.select("conv_id", tx.intent(F.col("transcript")).alias("intent"))


def transcript_sentiment(clean: DataFrame) -> DataFrame:
    """Lexicon sentiment from distinct cleaned tokens."""
    toks = tx.tokens(F.col("clean_text"))
    pos, neg = tx.lexicon_hits(toks, tx.POSITIVE_WORDS), tx.lexicon_hits(toks, tx.NEGATIVE_WORDS)
    out = clean.select("conv_id", pos.alias("pos_hits"), neg.alias("neg_hits"))
    total = F.col("pos_hits") + F.col("neg_hits")
    return out.withColumn("sentiment", F.when(total > 0, rnd((F.col("pos_hits") - F.col("neg_hits")) / total, 4))
                          .otherwise(0.0))


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------

TOKEN_PATTERN = r"(?U)\b\w\w+\b"
"""Word tokens of two or more word characters (Unicode-aware)."""


def english_stop_words() -> list[str]:
    """Spark's bundled English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def document_words(text: Column) -> Column:
    """Lower-cased word tokens of two or more characters, stop words removed."""
    stop = english_stop_words()
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), lambda t: ~t.isin(*stop))


def document_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(document, term) rows: the words of each text, then its adjacent bigrams."""
    rows = docs.select(id_col, document_words(F.col(text_col)).alias("__tok"))
    return rows.select(id_col, F.explode(F.concat("__tok", tx.bigrams(F.col("__tok")))).alias("term"))


def document_tfidf(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_features: int | None = None) -> DataFrame:
    """TF-IDF weight of each (document, term), scaled to unit length per document.

    idf = ln((1 + N) / (1 + df)) + 1 (smoothed); tf is the raw count. With
    ``max_features``, only the most frequent terms across the corpus are kept.

    Without it, every term counts and nothing but the texts and short keys of
    their terms is moved. With it, the few terms that are kept are joined with
    the documents' counts.
    """
    if max_features is None:
        words = docs.select(id_col, F.array_join(document_words(F.col(text_col)), " ").alias("__words"))
        n_docs, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()
        return term_weights(words, id_col, "__words", n_docs, chars)
    terms = document_terms(docs.select(id_col, text_col).repartition(id_col), id_col, text_col)
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    frequencies = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("__cf"))
    known = tf.join(frequencies.orderBy(F.desc("__cf"), "term").limit(max_features), "term")
    n_docs = docs.agg(F.count(F.lit(1)).alias("__n"))
    idf = F.log((1 + F.col("__n")) / (1 + F.col("df"))) + 1
    w = attach_row(known, n_docs).withColumn("idf", idf).withColumn("__w", F.col("tf") * F.col("idf"))
    norm = w.groupBy(id_col).agg(F.sqrt(F.sum(F.col("__w") * F.col("__w"))).alias("__norm"))
    return w.join(norm, id_col).select(id_col, "term", "tf", "idf",
                                       (F.col("__w") / F.col("__norm")).alias("weight"))


def quality_pipeline(width: int = 1 << 18, max_iter: int = 100, penalty: float = 1e-4) -> Pipeline:
    """Terms -> hashed counts -> IDF -> unit length -> penalised logistic regression.

    Every term counts, in one of ``width`` places chosen by its hash, so no
    vocabulary is gathered on the driver and none is cut off.
    """
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=width),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=penalty),
    ])


def document_quality_classifier(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """Train on labelled documents' TF-IDF features; predict the rest.

    Returns each unlabelled document's predicted label, the probabilities of
    the labels 0 and 1, and ``probabilities`` of all labels from 0 on. MLlib's IDF is ln((1 + N) / (1 + df)) without the +1 of
    the smoothed form, which changes weights but not which terms matter.
    """
    stop = english_stop_words()
    toks = F.filter(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0),
                    lambda t: ~t.isin(*stop))
    prepared = docs.select("doc_id", F.coalesce(toks, F.array().cast("array<string>")).alias("__tok")).select(
        "doc_id", F.concat("__tok", tx.bigrams(F.col("__tok"))).alias("terms"))
    lab = labels.select("doc_id", F.col(label_col).cast("double").alias("label")).where(F.col("label").isNotNull())
    train = prepared.join(lab, "doc_id")
    test = prepared.join(lab, "doc_id", "left_anti")
    model = quality_pipeline().fit(train)
    pred = model.transform(test)
    prob = vector_to_array("probability")
    return pred.select("doc_id", F.col("prediction").cast("int").alias("predicted_quality"),
                       prob[0].alias("prob_0"), prob[1].alias("prob_1"), prob.alias("probabilities"))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _clean(spark, folder):
    return transcript_clean(read_table(spark, folder, "conversations"))


def run_transcript_clean(spark, folder):
    return _clean(spark, folder)


def run_transcript_top_ngrams(spark, folder):
    return transcript_top_ngrams(_clean(spark, folder))


def run_transcript_intent(spark, folder):
    return transcript_intent(_clean(spark, folder))


def run_transcript_sentiment(spark, folder):
    return transcript_sentiment(_clean(spark, folder))


def run_document_tfidf(spark, folder):
    return document_tfidf(read_table(spark, folder, "documents"))


def run_document_quality_classifier(spark, folder):
    return document_quality_classifier(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
