"""Causal and segmentation models over the contact-centre data.

Propensity scores (MLlib logistic regression), nearest-score matching, a
Poisson bootstrap of the pooled difference-in-differences, k-means account
tiers and a class-balanced sample. Model fitting runs in MLlib's
distributed optimisers; sampling and resampling run inside tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import rnd
from ledgerlens.operators.matching import nearest_match
from ledgerlens.plans import contact
from ledgerlens.sources.files import stored
from ledgerlens.sources.tables import attach_row, bounded

BASELINE_FEATURES = ["pre_aht", "pre_csat", "tenure_months", "weekly_volume"]


def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by (x - mean) / population deviation (0 when constant)."""
    m = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"__m_{c}"), F.stddev_pop(c).alias(f"__s_{c}"))])
    j = attach_row(df, m)
    for c in cols:
        s = F.col(f"__s_{c}")
        j = j.withColumn(f"z_{c}", F.when(s != 0, (F.col(c) - F.col(f"__m_{c}")) / s).otherwise(0.0))
    return j.drop(*[f"__{k}_{c}" for c in cols for k in ("m", "s")])


def propensity_scores(features: DataFrame, cols=BASELINE_FEATURES, label: str = "is_treatment",
                      key: str = "agent_id") -> DataFrame:
    """P(treated) from an L2-regularised logistic regression on standardised features.

    The objective is 1/2 |w|^2 + sum of log-losses with an unpenalised
    intercept; MLlib minimises mean log-loss + regParam/2 |w|^2, so
    regParam = 1/n gives the same optimum.

    The features are stored first: scaling, fitting and scoring all read them.
    """
    rows = stored(features.dropna(subset=list(cols)).select(key, label, *cols), "features")
    z = standardise(rows, list(cols))
    data = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(z)
    data = data.withColumn("label", F.col(label).cast("double"))
    n = data.count()
    lr = LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=1000, tol=1e-12)
    model = lr.fit(data)
    return model.transform(data).select(key, label, vector_to_array("probability")[1].alias("propensity"))


def propensity_match(scores: DataFrame) -> DataFrame:
    """Each treated agent's nearest-propensity control, with replacement."""
    scores = stored(scores, "scores")  # the search reads them several times
    t = scores.where(F.col("is_treatment"))
    c = scores.where(~F.col("is_treatment"))
    m = nearest_match(t, c, "agent_id", "propensity")
    return m.select("agent_id", F.col("treated_score").alias("treated_propensity"),
                    F.col("control_key").alias("control_agent_id"),
                    F.col("control_score").alias("control_propensity"), "distance")


# --------------------------------------------------------------------------
# Bootstrap
# --------------------------------------------------------------------------

def _resampled(reps: int, seed: int):
    """Weights of distinct values in every replicate, added up per cell.

    A value that occurs n times gets a Poisson(n) weight, which is what n rows
    with Poisson(1) weights get together. It is drawn from the seed, the cell
    and the value, so it does not matter which task draws it.
    """
    def run(batches):
        sums = np.zeros((4, reps, 2))
        for pdf in batches:
            for cell, value, n in zip(pdf["cell"], pdf["value"], pdf["n"], strict=True):
                own = int.from_bytes(np.float64(value).tobytes(), "little")
                weight = np.random.Generator(np.random.SFC64([seed, cell, own])).poisson(n, reps)
                sums[cell, :, 0] += weight
                sums[cell, :, 1] += weight * value
        for cell in range(4):
            yield pd.DataFrame({"cell": cell, "rep": np.arange(reps, dtype=np.int32), "sw": sums[cell, :, 0], "swx": sums[cell, :, 1]})
    return run


def bootstrap_did(cells: DataFrame, treated: str, post: str, value: str, reps: int = 2000, seed: int = 42) -> DataFrame:
    """Bootstrap interval and p-values of the pooled difference-in-differences.

    The Poisson bootstrap resamples each cell with replacement in expectation.
    Equal values are counted first and draw one weight for each replicate, so
    the work grows with the distinct values and not with the rows. Tasks add
    up their own draws; Spark shuffles (cell, replicate) sums only.
    """
    t, p = F.col(treated), F.col(post)
    cell = F.when(t & ~p, 0).when(t & p, 1).when(~t & ~p, 2).otherwise(3)
    rows = cells.select(cell.alias("cell"), F.col(value).cast("double").alias("value"))
    values = rows.where("value is not null").groupBy("cell", "value").agg(F.count(F.lit(1)).alias("n"))
    sums = (values.mapInPandas(_resampled(reps, seed), "cell int, rep int, sw double, swx double")
            .groupBy("rep").pivot("cell", [0, 1, 2, 3])
            .agg(F.sum("sw").alias("sw"), F.sum("swx").alias("swx")))
    mean = {i: F.col(f"{i}_swx") / F.col(f"{i}_sw") for i in range(4)}
    draws = sums.select((mean[1] - mean[0] - (mean[3] - mean[2])).alias("d"))
    exact = rows.groupBy("cell").agg(F.avg("value").alias("m")).groupBy().pivot("cell", [0, 1, 2, 3]).agg(
        F.first("m"))
    est = (F.col("1") - F.col("0")) - (F.col("3") - F.col("2"))
    e = exact.select(est.alias("__est"))
    j = attach_row(draws, e)
    s = j.groupBy("__est").agg(
        F.percentile("d", 0.025).alias("__lo"), F.percentile("d", 0.975).alias("__hi"),
        F.avg(F.when(F.abs("d") >= F.abs("__est"), 1.0).otherwise(0.0)).alias("__pa"),
        F.avg(F.when(F.abs(F.col("d") - F.col("__est")) >= F.abs("__est"), 1.0).otherwise(0.0)).alias("__pc"))
    return s.select(rnd("__est", 4).alias("did_estimate"), rnd("__lo", 4).alias("ci_low"),
                    rnd("__hi", 4).alias("ci_high"), rnd("__pa", 4).alias("p_value_approx"),
                    rnd("__pc", 4).alias("p_value_centered"), (F.col("__pc") < 0.05).alias("significant"))


# --------------------------------------------------------------------------
# Segmentation
# --------------------------------------------------------------------------

def account_features(conv, outcomes):
    rows = contact.handle_time(conv).join(outcomes, "conversation_id")
    per = rows.groupBy("account_id").agg(
        F.avg("handle_sec").alias("avg_aht"), F.avg("csat_score").alias("avg_csat"),
        F.avg(F.col("resolved").cast("double")).alias("fcr_rate"), F.count(F.lit(1)).alias("call_volume"))
    return per.dropna()


def spread_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` points of ``sample``, each drawn by its squared distance to those before."""
    chosen = [sample[rng.integers(len(sample))]]
    while len(chosen) < k:
        gap = ((sample[:, None] - np.array(chosen)) ** 2).sum(axis=2).min(axis=1)
        chosen.append(sample[rng.choice(len(sample), p=gap / gap.sum()) if gap.any() else 0])
    return np.array(chosen)


def fit_centres(data: DataFrame, cols: list[str], k: int, restarts: int, seed: int,
                sample: int = 1000, passes: int = 300) -> np.ndarray:
    """The best of several k-means fits, which all advance in the same passes over ``data``.

    Starting points come from at most ``sample`` rows. Every pass moves the
    centres of all starts to the means of their rows, until none moves.
    """
    rows = data.orderBy(F.xxhash64(*cols), *cols).limit(sample).select(*cols).collect()
    if not rows:
        return np.zeros((k, len(cols)))
    rng = np.random.default_rng(seed)
    centres = np.array([spread_centres(np.array(rows, float), k, rng) for _ in range(restarts)])

    def totals(batches):
        size, sums, cost = np.zeros((restarts, k)), np.zeros((restarts, k, len(cols))), np.zeros(restarts)
        for pdf in batches:
            points = pdf.to_numpy(float)
            away = ((points[:, None, None] - centres) ** 2).sum(axis=3)
            nearest = away.argmin(axis=2)
            cost += away.min(axis=2).sum(axis=0)
            for start in range(restarts):
                np.add.at(size[start], nearest[:, start], 1)
                np.add.at(sums[start], nearest[:, start], points)
        yield pd.DataFrame({"place": np.arange(size.size + sums.size + restarts), "total": np.concatenate([size.ravel(), sums.ravel(), cost])})

    for _ in range(passes):
        found = data.select(*cols).mapInPandas(totals, "place int, total double").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
        size, sums, cost = np.split(np.array([r[1] for r in found]), [restarts * k, restarts * k * (1 + len(cols))])
        size, sums = size.reshape(restarts, k, 1), sums.reshape(centres.shape)
        # a centre without rows stays where it is
        moved = np.where(size > 0, sums / np.maximum(size, 1), centres)
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            break
        centres = moved
    return centres[cost.argmin()]


def segment_kmeans(features: DataFrame, cols: list[str], k: int = 4, rank_by: str = "avg_csat",
                   restarts: int = 10, seed: int = 42) -> DataFrame:
    """k-means on standardised ``cols``; best of ``restarts`` starts;
    clusters labelled ``Tier 1..k`` by mean ``rank_by``, highest first."""
    scaled = [f"z_{c}" for c in cols]
    data = stored(standardise(features, cols), "features")
    centres = fit_centres(data, scaled, k, restarts, seed)
    away = [sum(((F.col(c) - float(x)) ** 2 for c, x in zip(scaled, centre, strict=True)), F.lit(0.0)) for centre in centres]
    nearest = F.array_min(F.array(*(F.struct(d.alias("away"), F.lit(n).alias("cluster")) for n, d in enumerate(away))))["cluster"]
    labelled = data.withColumn("__cluster", nearest)
    tiers = labelled.groupBy("__cluster").agg(F.avg(rank_by).alias("__m")).select("__cluster", F.concat(
        F.lit("Tier "), F.row_number().over(Window.orderBy(F.desc("__m"), "__cluster")).cast("string")).alias("segment_label"))
    return labelled.join(F.broadcast(tiers), "__cluster").select(*features.columns, "segment_label")


def account_segments(conv, outcomes):
    feats = account_features(conv, outcomes)
    return segment_kmeans(feats, ["avg_aht", "avg_csat", "fcr_rate", "call_volume"])


# --------------------------------------------------------------------------
# Balanced sample
# --------------------------------------------------------------------------

def class_quotas(df: DataFrame, label: str, n: int) -> DataFrame:
    """Per class: as-even-as-possible quota of ``n`` capped by class size.

    L is the largest level with sum(min(size, L)) <= n; the remainder goes one
    each to the first classes (label order) larger than L. Computed on the
    collected list of class sizes inside one expression, so the quota table
    is lazy like any other.
    """
    sizes = df.groupBy(F.col(label).alias("l")).agg(F.count(F.lit(1)).alias("s"))
    arr = sizes.agg(F.sort_array(F.collect_list(F.struct("l", "s"))).alias("a"),
                    F.sum("s").alias("total"), F.max("s").alias("mx"))

    def capped(level):
        return F.aggregate("a", F.lit(0).cast("bigint"), lambda acc, x: acc + F.least(x["s"], level))

    def step(acc, _i):
        mid = ((acc["lo"] + acc["hi"] + 1) / 2).cast("bigint")
        ok = capped(mid) <= n
        return F.when(acc["lo"] >= acc["hi"], acc).when(
            ok, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), (mid - 1).alias("hi")))

    level = F.aggregate(F.sequence(F.lit(1), F.lit(64)),
                        F.struct(F.lit(0).cast("bigint").alias("lo"), F.col("mx").cast("bigint").alias("hi")),
                        step, lambda acc: acc["lo"])
    arr = arr.withColumn("L", level).withColumn("r", F.lit(n) - capped(F.col("L")))
    q = arr.select(F.explode(F.transform("a", lambda x, i: F.struct(
        x["l"].alias("l"), x["s"].alias("s"),
        F.size(F.filter(F.slice("a", 1, i + 1), lambda y: y["s"] > F.col("L"))).alias("pos")))).alias("c"),
        "L", "r", "total")
    quota = F.when(F.col("total") <= n, F.col("c.s")).otherwise(
        F.least(F.col("c.s"), F.col("L"))
        + F.when((F.col("c.s") > F.col("L")) & (F.col("c.pos") <= F.col("r")), 1).otherwise(0))
    return q.select(F.col("c.l").alias(label), quota.cast("bigint").alias("quota"))


def balanced_sample(df: DataFrame, label: str, key: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Draw ``n`` rows spread as evenly as possible across ``label`` classes.

    Rows are ranked per class by a seeded hash of ``key``; the filter on the
    rank against the literal ``n`` lets Spark keep at most ``n`` rows per class
    in each task before the shuffle, so no class is gathered whole.
    """
    quotas = bounded(class_quotas(df, label, n))
    h = F.xxhash64(F.col(key), F.lit(seed))
    w = Window.partitionBy(label).orderBy(h, key)
    ranked = df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    return ranked.join(quotas, label).where(F.col("__r") <= F.col("quota")).select(*df.columns)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _tables(spark, folder):
    from ledgerlens.sources.tables import read_table
    return (read_table(spark, folder, "cc_conversations"), read_table(spark, folder, "agents"),
            read_table(spark, folder, "cc_outcomes"), read_table(spark, folder, "cc_accounts"))


def run_propensity_scores(spark, folder):
    conv, agents, outcomes, accounts = _tables(spark, folder)
    return propensity_scores(contact.agent_baseline_features(conv, agents, outcomes, accounts))


def run_propensity_match(spark, folder):
    return propensity_match(run_propensity_scores(spark, folder))


def run_pilot_bootstrap_interval(spark, folder):
    conv, agents, _outcomes, accounts = _tables(spark, folder)
    cells = contact.pilot_cells(conv, agents, accounts)
    return bootstrap_did(cells, "is_assist_enabled", "is_post", "handle_sec")


def run_account_segments(spark, folder):
    conv, _agents, outcomes, _accounts = _tables(spark, folder)
    return account_segments(conv, outcomes)


def run_balanced_sample(spark, folder):
    conv, *_ = _tables(spark, folder)
    return balanced_sample(conv.select("conversation_id", "channel"), "channel", "conversation_id", 1000)
