"""Model jobs: the feature table, classifiers, cross-validation, rolling refits and PCA scores."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import ACTIVITY_COLUMNS, txn_date
from cardlens.operators import correlation, density, ensemble, features, isolation, labels, learning, models, review, rules
from cardlens.operators.currency import convert_to_usd, with_usd_amount
from cardlens.operators.dedupe import one_record_per_id
from cardlens.plans import inputs
from cardlens.plans.jobs import TRAIN_CUTOFF
from cardlens.session import exists, output_dir, run_dir, stored, stored_result
from cardlens.sources.sinks import read_table, write_table

FEATURE_COLUMNS = ["transaction_id", "customer_id", "split", "fold", "month", "secs_since_prev", "n_prev_same_hour",
                   "n_tx_1h", "n_vendors_1h", "n_countries_1h", "n_tx_24h", "n_vendors_24h", "n_countries_24h",
                   "prior_country_share", "home_distance_km", "amount_usd", "ratio_to_prior_mean", "slope_last_5",
                   "card_prev_uses", "card_present_share", "first_device_use", "currency_risk", "is_fraud"]

# Retraining periods: (period, first date, last date).
PERIODS = [(1, dt.date(2025, 3, 1), dt.date(2025, 3, 10)), (2, dt.date(2025, 3, 11), dt.date(2025, 3, 20)),
           (3, dt.date(2025, 3, 21), dt.date(2025, 3, 31))]


def build_feature_table(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = TRAIN_CUTOFF,
                        records: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per deduplicated transaction: splits, all feature families, currency risk and the label.

    ``records`` replaces the deduplicated transactions; it must have one row per id.
    ``keep`` names columns of the transactions to return as well.

    Each family adds its columns to the rows, so there is one shuffle by card and
    one by customer, and no join of the families.
    """
    dedup = inputs.deduped_transactions(spark, tables_dir) if records is None else records
    needed = ["transaction_id", "customer_id", "card_number", "timestamp", "vendor", "country", "city", "currency",
              "is_card_present", "device_fingerprint", "amount", "is_fraud"]
    rows = features.with_card_usage(dedup.select(*dict.fromkeys([*needed, *keep])))
    rows = features.with_home_distance(rows, inputs.homes(spark, tables_dir), inputs.places(spark, tables_dir))
    rows = rows.drop(*{"card_number", "is_card_present", "device_fingerprint", "city"} - set(keep))
    rows = with_usd_amount(stored(rows, "card-features"), inputs.rates(spark, tables_dir)).drop(*{"amount"} - set(keep))
    table = features.customer_history(rows).select("*", *labels.split_columns(cutoff))
    # One row per currency code.
    risk = F.broadcast(labels.currency_risk_encoding(inputs.transactions(spark, tables_dir), cutoff).drop("n_train"))
    table = table.join(risk, table["currency"].eqNullSafe(risk["currency"]), "left").drop(risk["currency"])
    return table.select(*dict.fromkeys([*FEATURE_COLUMNS, *keep]))


def model_feature_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the feature table and return it."""
    out = out or output_dir(spark, "model_features", tables_dir)
    write_table(build_feature_table(spark, tables_dir), out)
    return read_table(spark, out)


def _model_rows(spark: SparkSession, tables_dir: str, features_path: str | None = None) -> DataFrame:
    """Model inputs, written once: the pipeline's indexers and the trees each pass over them.

    ``features_path`` names a table that :func:`model_feature_table` has written; without one it is built here.
    """
    def build() -> DataFrame:
        if features_path:
            source = inputs.deduped_transactions(spark, tables_dir).select("transaction_id", *models.SOURCE_COLUMNS)
            return models.model_inputs(read_table(spark, features_path).join(source, "transaction_id"))
        return models.model_inputs(build_feature_table(spark, tables_dir, keep=models.SOURCE_COLUMNS))

    return stored_result(build, "model-inputs", models.PART_ROWS)


def fraud_classifier(spark: SparkSession, tables_dir: str, kind: str = "forest", features_path: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Fit on the training split, write and return the test split's ``(transaction_id, score, predicted)``."""
    rows = _model_rows(spark, tables_dir, features_path)
    model = models.fit(rows.where(F.col("split") == "train"), kind)
    scored = models.score(model, rows.where(F.col("split") == "test"))
    out = out or output_dir(spark, f"classifier_scores_{kind}", tables_dir)
    write_table(scored.select("transaction_id", "score", (F.col("score") >= 0.5).alias("predicted")), out)
    return read_table(spark, out)


COMPARISON = ("kind string, n_scored bigint, n_fraud bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
              "precision double, recall double, f1 double, auc double, best boolean")


def classifier_comparison(spark: SparkSession, tables_dir: str, features_path: str | None = None) -> DataFrame:
    """Fit each kind of classifier on the training split and measure it on the labelled rows of the test split.

    All kinds share one set of model inputs.  The best one has the highest ROC AUC; on a tie the first by name.
    """
    rows = _model_rows(spark, tables_dir, features_path)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    found = {kind: models.flag_metrics(models.score(models.fit(train, kind), test)) for kind in sorted(models.KINDS)}
    best = max(found, key=lambda kind: found[kind]["auc"])
    return spark.createDataFrame([{"kind": kind, **values, "best": kind == best} for kind, values in found.items()], COMPARISON)


def classifier_cross_validation(spark: SparkSession, tables_dir: str, kind: str = "forest", k: int = 5,
                                features_path: str | None = None) -> DataFrame:
    """Per fold of the training split: labelled rows scored and the ROC AUC of a model fitted on the others.

    Currency risk is learned anew for each fold, as it must not know the labels that it is tested on.
    """
    rows = _model_rows(spark, tables_dir, features_path).where((F.col("split") == "train") & F.col("label").isNotNull())
    results = []
    for fold in range(k):
        known = rows.where(F.col("fold") != fold)
        encoded = models.with_currency_risk_from(known, rows)
        model = models.fit(encoded.where(F.col("fold") != fold), kind)
        scored = models.score(model, encoded.where(F.col("fold") == fold))
        results.append((fold, scored.count(), models.roc_auc(scored)))
    return spark.createDataFrame(results, "fold int, n_scored bigint, auc double")


def rolling_retrain(spark: SparkSession, tables_dir: str, kind: str = "forest", out: str | None = None) -> DataFrame:
    """For periods 2 and 3: merge reports known before the period, refit on earlier periods, score the period.

    Every id is scored, those with conflicting records included.  Currency
    risk is left out of the features here because it is fitted on labels up to
    a fixed cutoff; every other feature uses only earlier rows.
    """
    tx = inputs.transactions(spark, tables_dir)
    feedback = inputs.feedback(spark, tables_dir)
    table = build_feature_table(spark, tables_dir, records=one_record_per_id(tx), keep=models.SOURCE_COLUMNS)
    rows = models.model_inputs(table, with_currency_risk=False).drop("label")
    for period, first, _ in PERIODS[1:]:
        known = labels.merge_label_feedback(tx, feedback, before=dt.datetime.combine(first, dt.time()))
        rows = rows.join(known.select("transaction_id", F.col("label").cast("double").alias(f"known_{period}")), "transaction_id", "left")
    rows = stored(rows, "model-inputs", models.PART_ROWS)
    day = F.to_date("timestamp")
    every = None
    for period, first, last in PERIODS[1:]:
        labelled = rows.withColumn("label", F.col(f"known_{period}")).drop(*[f"known_{p}" for p, _, _ in PERIODS[1:]])
        model = models.fit(labelled.where((day >= F.lit(PERIODS[0][1])) & (day < F.lit(first))), kind)
        scored = models.score(model, labelled.where((day >= F.lit(first)) & (day <= F.lit(last)))).select(
            "transaction_id", F.lit(period).alias("period"), "score")
        every = scored if every is None else every.unionByName(scored)
    out = out or output_dir(spark, "rolling_scores", tables_dir)
    write_table(every, out)
    return read_table(spark, out)


def incremental_fraud_model(spark: SparkSession, tables_dir: str, base: str | None = None,
                            first: dt.date = dt.date(2025, 3, 2), last: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Score each day's payments with a model that has learned all labels known before that day, each once.

    ``base`` holds the model and the scores of every day.  A run with the ``base`` of an earlier
    one goes on after its last finished day, from the model stored there.
    """
    base = base or run_dir(spark, "incremental-model")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    ahead = [day for day in days if not exists(spark, f"{base}/scores/txn_date={day}/_SUCCESS")]
    if ahead:
        tx = inputs.deduped_with_usd(spark, tables_dir)
        work = run_dir(spark, "incremental-model-input")
        (tx.select("transaction_id", txn_date("timestamp").alias("day"), learning.property_buckets().alias("buckets"))
         .write.partitionBy("day").parquet(f"{work}/payments"))
        payments = read_table(spark, f"{work}/payments")
        (learning.lessons(tx, inputs.feedback(spark, tables_dir)).join(payments.drop("day"), "transaction_id")
         .write.partitionBy("day").parquet(f"{work}/lessons"))
        lessons = read_table(spark, f"{work}/lessons")
    for day in ahead:
        before = day - dt.timedelta(days=1)
        new = lessons.where(F.col("day") < F.lit(day))
        if day == first:
            model = spark.createDataFrame([], learning.MODEL)
        else:
            model, new = read_table(spark, f"{base}/model/{before}"), new.where(F.col("day") >= F.lit(before))
        write_table(learning.learned(model, new), f"{base}/model/{day}")
        chance = learning.fraud_chance(read_table(spark, f"{base}/model/{day}"))
        write_table(payments.where(F.col("day") == F.lit(day)).select("transaction_id", chance.alias("score")), f"{base}/scores/txn_date={day}")
    scores = spark.read.schema("transaction_id string, score double, txn_date date").parquet(f"{base}/scores")
    return scores.select("transaction_id", "txn_date", "score")


# What the review queue and the screening rules need of a payment.
REVIEWED = ["transaction_id", "customer_id", "timestamp", "amount_usd", "currency", "channel", *models.RAW_FLAGS]


def daily_review_queue(spark: SparkSession, tables_dir: str, kind: str = "forest", features_path: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Write for each day of the test split the payments to review first, and return these queues.

    The classifier is fitted on the training split.  With ``out``, the queue of a
    date replaces the one that an earlier run wrote there; queues of other dates stay.
    """
    rows = _model_rows(spark, tables_dir, features_path)
    model = models.fit(rows.where(F.col("split") == "train"), kind)
    scored = models.with_flags(models.with_score(model, rows.where(F.col("split") == "test")))
    queue = review.review_queue(stored(scored.select(*REVIEWED, "score"), "scored-payments"))
    out = out or run_dir(spark, "review-queue")
    queue.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("txn_date").parquet(out)
    return spark.read.schema(queue.schema).parquet(out).select(*queue.columns)


def _anomaly_matrix(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    usd = inputs.usd_transactions(spark, tables_dir)
    matrix = correlation.numeric_feature_matrix(usd, keep=["transaction_id"])
    return matrix, [c for c in correlation.FEATURES if c != "is_fraud"]


def reconstruction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA reconstruction error of the standardised numeric features (three components)."""
    matrix, required = _anomaly_matrix(spark, tables_dir)
    return models.reconstruction_errors(matrix, 3, models.PCA_FEATURES, required)


def isolation_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How easily random splits isolate each transaction from the others; labels play no part."""
    usd = convert_to_usd(inputs.deduped_transactions(spark, tables_dir), inputs.rates(spark, tables_dir))
    matrix = correlation.numeric_feature_matrix(usd, keep=["transaction_id"])
    return isolation.isolation_scores(matrix, models.PCA_FEATURES)


def local_density_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much sparser each transaction's surroundings are than those of the 20 transactions most like it.

    Amounts and counts enter by their logarithm and the hour as a point on a circle; labels play no part.
    """
    usd = convert_to_usd(inputs.deduped_transactions(spark, tables_dir), inputs.rates(spark, tables_dir))
    rows = isolation.usable_rows(correlation.numeric_feature_matrix(usd, keep=["transaction_id"]), models.PCA_FEATURES, "transaction_id")
    angle = F.col("hour") * (math.pi / 12)
    sized = ["amount", *ACTIVITY_COLUMNS]
    columns = {c: F.signum(c) * F.log1p(F.abs(c)) for c in sized} | {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}
    flags = [c for c in models.PCA_FEATURES if c not in sized and c != "hour"]
    return density.local_outlier_factors(rows.withColumns(columns), [*columns, *flags])


def cluster_anomaly_scores(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Distance of each transaction's standardised numeric features from its nearest k-means centre.

    A second anomaly method beside the principal-component one: a payment
    far from every typical cluster of behaviour scores high.  Rows missing a
    feature are left out, as for the reconstruction error.
    """
    rows = stored(cluster_rows(spark, tables_dir), "cluster-rows", models.PART_ROWS)
    return models.cluster_distances(models.fit_clusters(rows, k), rows)


def cluster_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustered features as doubles, for rows with every numeric feature present."""
    matrix, required = _anomaly_matrix(spark, tables_dir)
    rows = matrix.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in required)))
    return rows.select("transaction_id", *[F.col(c).cast("double").alias(c) for c in models.PCA_FEATURES])


# Vote thresholds of the ensemble members: the rule score counts weighted
# rules, so two rules must fire; the classifier gives a probability; the two
# anomaly scores vote in their top percent.
ENSEMBLE_RULE_THRESHOLD = 2.0
ENSEMBLE_CLASSIFIER_THRESHOLD = 0.5
ENSEMBLE_ANOMALY_QUANTILE = 0.99
ENSEMBLE_WEIGHTS = {"rules": 1.0, "classifier": 2.0, "reconstruction": 1.0, "cluster": 1.0}


def _quantile(df: DataFrame, col: str, q: float) -> float:
    return df.agg(F.percentile_approx(col, q, 10000).alias("q")).first()["q"]


def ensemble_scores(spark: SparkSession, tables_dir: str, kind: str = "forest",
                    features_path: str | None = None) -> DataFrame:
    """Rule, classifier and anomaly scores of each test-split transaction, combined by vote and by mean.

    The classifier is fitted on the training split; the rule score and both
    anomaly scores need no labels.  The anomaly thresholds are the 99th
    percentile of each score over all transactions (one approximate
    aggregation each).  A member without a score for a row abstains.
    """
    rows = _model_rows(spark, tables_dir, features_path)
    model = models.fit(rows.where(F.col("split") == "train"), kind)
    test = models.with_flags(models.with_score(model, rows.where(F.col("split") == "test")))
    scores = test.select("transaction_id", F.col("label").cast("int").alias("is_fraud"), F.col("score").alias("classifier"),
                         rules.score_column(rules.rule_columns()).alias("rules"))
    # The anomaly scores cover every stored record; repeated records of one id
    # are identical, so one score per id is kept before joining.
    recon = stored(reconstruction_anomaly_scores(spark, tables_dir).groupBy("transaction_id")
                   .agg(F.max("error").alias("reconstruction")), "reconstruction-scores")
    cluster = stored_result(lambda: cluster_anomaly_scores(spark, tables_dir).groupBy("transaction_id")
                            .agg(F.max("distance").alias("cluster")), "cluster-scores")
    thresholds = {"rules": ENSEMBLE_RULE_THRESHOLD, "classifier": ENSEMBLE_CLASSIFIER_THRESHOLD,
                  "reconstruction": _quantile(recon, "reconstruction", ENSEMBLE_ANOMALY_QUANTILE),
                  "cluster": _quantile(cluster, "cluster", ENSEMBLE_ANOMALY_QUANTILE)}
    scores = scores.join(recon, "transaction_id", "left").join(cluster, "transaction_id", "left")
    return ensemble.combine_votes(scores, thresholds, ENSEMBLE_WEIGHTS)


def ensemble_metrics(spark: SparkSession, tables_dir: str, features_path: str | None = None) -> DataFrame:
    """Precision, recall and F1 of each ensemble decision against the labels of the test split."""
    return ensemble.decision_metrics(ensemble_scores(spark, tables_dir, features_path=features_path))
