"""Analytics on top of the survivors: identity groups, sketches and the wrong-number risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshline.config import DEFAULT_CONFIG, FreshnessConfig
from freshline.functions.dates import age_years
from freshline.functions.text import present_stripped, strip_ws
from freshline.operators.components import connected_components
from freshline.operators.ranking import ranked_within
from freshline.plans.common import annotated, properties
from freshline.sources.workspace import new_run_dir

# Tiers that get their own indicator in the risk model; T1 is the baseline.
RISK_TIERS = ("T2", "T3", "T6", "T8", "ClientCRM", "Others", "Unknown")
# Weight of the L2 penalty on the non-intercept weights, added to the mean log-loss.
RISK_L2 = 0.0005


# --- identity groups ---

def key_id_edges(numbers: DataFrame, na_tokens) -> DataFrame:
    """Distinct (client, property_key, id) links; ids are stripped and missing ids dropped."""
    with_id = numbers.select("client", "property_key", strip_ws(F.col("id")).alias("_id"))
    return (
        with_id.select("client", "property_key", present_stripped(F.col("_id"), na_tokens).alias("pid"))
        .where(F.col("pid").isNotNull())
        .distinct()
    )


def identity_groups(numbers: DataFrame, na_tokens) -> DataFrame:
    """Connected groups of property keys linked through shared ids, per client.

    Keys and ids are the nodes of one graph per client. Keys sort before ids,
    so the smallest node of a component is its smallest key, which names the group.
    """
    edges = key_id_edges(numbers, na_tokens)
    key, pid = F.concat(F.lit("a"), "property_key"), F.concat(F.lit("b"), "pid")
    nodes = connected_components(edges.select("client", key.alias("a"), pid.alias("b")), ["client"]).select(
        "client", F.expr("substring(node, 2)").alias("name"), F.expr("startswith(node, 'a')").alias("is_key"),
        F.expr("substring(component, 2)").alias("group_key"))
    groups = nodes.groupBy("client", "group_key").agg(
        F.count_if("is_key").alias("group_size"), F.array_sort(F.collect_set(F.when(~F.col("is_key"), F.col("name")))).alias("ids"))
    linked = nodes.where("is_key").withColumnRenamed("name", "property_key").join(groups, ["client", "group_key"])
    keys = numbers.select("client", "property_key").distinct()
    return keys.join(linked, ["client", "property_key"], "left").select(
        "client", "property_key", F.coalesce("group_key", "property_key").alias("group_key"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("ids", F.array().cast("array<string>")).alias("ids"),
    )


def property_identity_groups(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Composite keys linked into identity groups through shared property IDs, per client."""
    return identity_groups(annotated(spark, base_dir, config).select("client", "property_key", "id"), config.na_tokens)


# --- sketches ---

def approx_distinct_properties(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG, rsd: float = 0.005
) -> DataFrame:
    """HyperLogLog++ estimate of distinct properties per client (relative error rsd, exact when small)."""
    return annotated(spark, base_dir, config).groupBy("client").agg(
        F.approx_count_distinct("property_key", rsd).cast("double").alias("estimated_properties")
    )


def approx_age_quantiles(
    spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th-percentile age in days of dated survivors, per client."""
    dated = properties(spark, base_dir, config).where(F.col("full_created_at").isNotNull())
    q = F.percentile_approx("full_age_days", [0.5, 0.9], accuracy)
    return dated.groupBy("client").agg(F.count(F.lit(1)).alias("n_dated"), q.alias("q")).select(
        "client", "n_dated", F.col("q")[0].cast("long").alias("p50_days"), F.col("q")[1].cast("long").alias("p90_days")
    )


# --- wrong-number risk ---

def risk_training_set(view: DataFrame) -> DataFrame:
    """Dated survivors of clients that log wrong numbers, counted by label, age and tier.

    Equal survivors share one row with their number as weight, so the fit
    passes over a table whose size depends on ages and tiers, not on
    properties, and clients are picked after that aggregation.
    """
    dated = F.col("full_created_at").isNotNull()
    counts = view.groupBy("client", F.when(dated, F.col("full_age_days")).alias("age_days"), "full_tier", "in_wrong").agg(
        F.count_if(dated).alias("n"))
    tracks = F.bool_or("in_wrong").over(Window.partitionBy("client"))
    rows = counts.withColumn("tracks", tracks).where("tracks and n > 0").groupBy("age_days", "full_tier", "in_wrong").agg(
        F.sum("n").alias("weight"))
    return rows.select(
        F.col("in_wrong").cast("double").alias("label"), F.col("weight").cast("double").alias("weight"),
        age_years(F.col("age_days")).alias("age_years"),
        *[(F.col("full_tier") == t).cast("double").alias(f"tier_{t}") for t in RISK_TIERS],
    )


def fit_risk_model(training: DataFrame, max_iter: int = 500) -> tuple[dict[str, float], int]:
    """Logistic regression with intercept, minimizing mean log-loss + RISK_L2 * |w|^2 (intercept unpenalized).

    Spark ML's L-BFGS runs distributed; its objective is mean log-loss plus
    regParam / 2 * |w|^2 without standardization, so regParam = 2 * RISK_L2.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    features = ["age_years", *[f"tier_{t}" for t in RISK_TIERS]]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(training)
    model = LogisticRegression(
        regParam=2 * RISK_L2, elasticNetParam=0.0, standardization=False, fitIntercept=True,
        maxIter=max_iter, tol=1e-12, family="binomial", weightCol="weight",
    ).fit(assembled)
    weights = {"intercept": float(model.intercept)}
    weights.update({f: float(w) for f, w in zip(features, model.coefficients.toArray())})
    return weights, int(training.agg(F.sum("weight")).first()[0])


def wrong_number_risk_model(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Learned weights of data age and tier for predicting a wrong-number property."""
    training = risk_training_set(properties(spark, base_dir, config)).cache()
    try:
        weights, n = fit_risk_model(training)
    finally:
        training.unpersist()
    rows = [(k, v, n) for k, v in weights.items()]
    return spark.createDataFrame(rows, "feature string, weight double, n_train bigint")


def risk_scores(view: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Risk of every dated survivor from fixed model weights."""
    score = F.lit(weights["intercept"]) + F.lit(weights["age_years"]) * age_years(F.col("full_age_days"))
    for t in RISK_TIERS:
        score = score + F.when(F.col("full_tier") == t, F.lit(weights[f"tier_{t}"])).otherwise(F.lit(0.0))
    dated = view.where(F.col("full_created_at").isNotNull())
    return dated.select("client", "property_key", (F.lit(1.0) / (F.lit(1.0) + F.exp(-score))).alias("risk"))


def wrong_number_risk_scores(spark: SparkSession, base_dir: str, config: FreshnessConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every dated survivor scored with the learned wrong-number risk and ranked within its client."""
    path = new_run_dir(spark, "risk_view")
    view = properties(spark, base_dir, config).select(
        "client", "property_key", "full_created_at", "full_age_days", "full_tier", "in_wrong")
    view.write.parquet(path)  # deduplicated once, for fitting and scoring
    view = spark.read.schema(view.schema).parquet(path)
    training = risk_training_set(view).cache()
    try:
        weights, _ = fit_risk_model(training)
    finally:
        training.unpersist()
    scored = risk_scores(view, weights)
    ranked = ranked_within(scored, ["client"], [F.desc("risk"), F.asc("property_key")], out="risk_rank")
    return ranked.select("client", "property_key", "risk", "risk_rank")
