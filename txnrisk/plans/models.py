"""Training and evaluation jobs of the warehouse and balance-log fraud models.

``train_warehouse`` and ``train_balance_log`` run the whole pipeline -
frame, features, exact stratified split, balanced weights, logistic
regression and forest - and publish the fitted codes, models and
evaluation tables under the shared output folder, keyed by a fingerprint
of the input files.  The narrower jobs (coefficients, scores,
importances, ...) reuse the newest committed training of the same inputs
instead of fitting again; a new input folder or changed files trigger a
fresh training.

The feature rows are checkpointed once; they feed the split, both fits and
the scoring; every step is deterministic (keyed draws, seeded forests), so
partitions lost with an executor are recomputed to the same values.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import __version__
from txnrisk.config import BALANCE_LOG_FEATURES, DEFAULT_SEED, WAREHOUSE_FEATURES
from txnrisk.functions.keyed import uniform
from txnrisk.functions.rounding import rounded_ratio
from txnrisk.operators import features, frames, ingest, metrics, models, split
from txnrisk.operators.forest import Forest
from txnrisk.operators.keys import with_copy_key
from txnrisk.sources import export, storage
from txnrisk.sources.tables import Warehouse, read_table, table_path

#: Training rows of one task; every task reports to the driver in each pass of a fit, so there should not be many.
ROWS_PER_PARTITION = 100_000

MODEL_NAMES = ("logistic_regression", "random_forest")

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()), T.StructField("test_fraud", T.LongType()),
    T.StructField("test_auc", T.DoubleType()), T.StructField("fraud_precision", T.DoubleType()),
    T.StructField("fraud_recall", T.DoubleType()), T.StructField("fraud_f1", T.DoubleType())])


@dataclass
class Trained:
    root: str
    run: str
    feature_names: list[str]
    codes: dict
    threshold: float | None
    forest_rows: int
    lr: LogisticRegressionModel
    rf: RandomForestClassificationModel | Forest

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/run={self.run}/{name}")


def _fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """Identifies the library version and the data: every file's path, size and modification time."""
    files = sorted((r.path, r.length, str(r.modificationTime)) for n in names for r in
                   spark.read.format("binaryFile").load(table_path(tables_dir, n)).select("path", "length", "modificationTime").collect())
    return hashlib.sha1(json.dumps([__version__, files]).encode()).hexdigest()


def _models_root(spark: SparkSession, kind: str, tables_dir: str, num_trees: int) -> str:
    """Where the models of one tables folder are kept; each training is a new run there."""
    folder = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{storage.shared_dir(spark)}/{kind}_models/{folder}-{num_trees}-whole-trees"


def _load(spark: SparkSession, root: str, data: str | None = None) -> Trained | None:
    """The newest committed training under ``root``; none if it was fitted to other data than ``data``."""
    runs = storage.committed_runs(spark, root)
    if not runs:
        return None
    run = runs[-1]
    meta = json.loads(spark.read.text(f"{root}/run={run}/meta").collect()[0].value)
    if data not in (None, meta["data"]):
        return None
    return Trained(root, run, meta["feature_names"], meta["codes"], meta["threshold"], meta["forest_rows"],
                   LogisticRegressionModel.load(f"{root}/models-{run}/logistic_regression"),
                   models.load_forest(spark, f"{root}/models-{run}/random_forest", meta["preset"]))


def fit_models(parts: DataFrame, keys: list[str], n_features: int, preset: str, num_trees: int = 100,
               fit_rows: int | None = None) -> tuple[LogisticRegressionModel, RandomForestClassificationModel | Forest, dict, int]:
    """Fit both models to the rows of ``parts`` whose ``split`` is 'train', both classes weighing the same.

    Returns the models, the class weights and the rows that the forest
    learned from: all, unless ``fit_rows`` is given; then a forest of unlimited
    depth learns from about so many at most, drawn evenly.
    """
    train = parts.where(F.col("split") == "train")
    weights = split.class_weights(train)
    train_rows = sum(n for _, n in weights.values())

    def ordered(rows: DataFrame, count: int) -> DataFrame:
        # The trees' samples depend on each row's place: partitions follow from
        # the number of rows, not of cores, and rows are in order within them.
        return (split.with_weights(rows, weights).repartition(1 + count // ROWS_PER_PARTITION, *keys).sortWithinPartitions(*keys)
                .persist(StorageLevel.MEMORY_AND_DISK))

    whole = preset != "warehouse" or fit_rows is None or train_rows <= fit_rows
    weighted = ordered(train, train_rows)
    some = weighted if whole else ordered(train.where(uniform(DEFAULT_SEED, "fit", *keys) < fit_rows / train_rows), fit_rows)
    try:
        # The regression's many short passes leave cores idle, which the forest uses meanwhile.
        with ThreadPoolExecutor(1) as beside:
            lr = beside.submit(inheritable_thread_target(parts.sparkSession)(models.fit_logistic_regression), weighted)
            rf = models.fit_random_forest(some, n_features, preset, num_trees=num_trees, keys=keys)
            return lr.result(), rf, weights, train_rows if whole else some.count()
    finally:
        weighted.unpersist()
        some.unpersist()


def _fit_and_publish(spark: SparkSession, root: str, rows: DataFrame, keys: list[str],
                     feature_names: list[str], preset: str, codes: dict, threshold: float | None,
                     extra_tables: dict[str, DataFrame] | None = None, num_trees: int = 100, data: str = "",
                     fit_rows: int | None = None) -> Trained:
    """Split, weight, fit both models (see ``fit_models``), evaluate on all test rows and publish everything."""
    run = storage.new_run_id()
    # The rows feed the split, both fits, the scoring and the evaluation: a
    # checkpoint in the cluster's checkpoint folder cuts the lineage of the
    # joins and features, so a lost executor re-reads it instead.
    storage.ensure_checkpoint_dir(spark)
    rows = rows.select(*keys, "features", "label").checkpoint()
    parts = split_rows(rows, keys)
    test = parts.where(F.col("split") == "test")
    lr, rf, weights, forest_rows = fit_models(parts, keys, len(feature_names), preset, num_trees, fit_rows)
    lr.save(f"{root}/models-{run}/logistic_regression")
    rf.save(f"{root}/models-{run}/random_forest")
    scores = models.score(lr, test, "logistic_regression", keys + ["label"]).unionByName(
        models.score(rf, test, "random_forest", keys + ["label"]))
    tables = {"split": parts.select(*keys, "label", "split"), "scores": scores}
    tables.update(extra_tables or {})
    _write_run(spark, root, run, tables)
    scored = spark.read.parquet(f"{root}/run={run}/scores")
    evaluation = _evaluate(spark, scored, parts, weights)
    w_rows = [(float(c), int(m), float(w)) for c, (w, m) in sorted(weights.items())]
    side = {
        "metrics": evaluation["metrics"],
        "classification_reports": evaluation["reports"],
        "feature_importance": spark.createDataFrame(models.importances(rf, feature_names),
                                                    "feature string, importance double, rank int"),
        "coefficients": spark.createDataFrame(models.coefficients(lr, feature_names),
                                              "feature string, coefficient double"),
        "class_weights": spark.createDataFrame(w_rows, "label double, train_rows long, weight double"),
        "codes": spark.createDataFrame([(c, v, k) for c, m in codes.items() for v, k in m.items()],
                                       "column_name string, value string, code int"),
    }
    _write_run(spark, root, run, side)
    meta = json.dumps({"feature_names": feature_names, "codes": codes, "threshold": threshold,
                       "preset": preset, "data": data, "forest_rows": forest_rows})
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(f"{root}/run={run}/meta")
    storage.commit(spark, root, run, sorted(list(tables) + list(side) + ["meta"]))
    return Trained(root, run, feature_names, codes, threshold, forest_rows, lr, rf)


def split_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The stratified split of ``rows``, saved: the fits, the scoring and the evaluation all read it."""
    return storage.saved(split.stratified_split(rows, "label", keys))


def _write_run(spark, root, run, tables):
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/run={run}/{name}")


def _evaluate(spark: SparkSession, scored: DataFrame, parts: DataFrame, weights: dict) -> dict:
    sizes = parts.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("fraud")).collect()
    counts, test_fraud = {r["split"]: r["rows"] for r in sizes}, sum(r["fraud"] for r in sizes if r["split"] == "test")
    aucs = {r["model"]: r["auc"] for r in metrics.roc_auc_value(scored, "probability", "label", ["model"]).collect()}
    metric_rows, report_rows = [], []
    for name in MODEL_NAMES:
        part = scored.where(F.col("model") == name).select(
            (F.col("label") == 1.0).alias("actual"), (F.col("prediction") == 1).alias("predicted"))
        rep = metrics.report_rows(metrics.confusion_counts(part, "actual", "predicted"))
        report_rows += [(name, *r) for r in rep]
        fraud = next(r for r in rep if r[0] == "Fraud")
        metric_rows.append((name, counts.get("train", 0), counts.get("test", 0), int(test_fraud),
                            aucs.get(name), fraud[1], fraud[2], fraud[3]))
    report_schema = T.StructType([T.StructField("model", T.StringType())] + metrics.REPORT_SCHEMA.fields)
    return {"metrics": spark.createDataFrame(metric_rows, METRICS_SCHEMA),
            "reports": spark.createDataFrame(report_rows, report_schema)}


# ------------------------------------------------------------- warehouse

WAREHOUSE_INPUTS = ["transactions", "fraud_labels", "accounts", "customers", "locations", "devices"]


def warehouse_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    """Feature rows of every labelled transaction and the codes fitted on all of them."""
    wh = Warehouse.read(spark, tables_dir)
    codes = features.codes_as_dict(features.fit_label_codes(frames.text_values(wh)))
    return features.warehouse_features(frames.model_frame(wh), codes), codes


def train_warehouse(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    num_trees: int = 100, fit_rows: int | None = None) -> Trained:
    root = output_dir or _models_root(spark, "warehouse", tables_dir, num_trees)
    data = _fingerprint(spark, tables_dir, WAREHOUSE_INPUTS)
    rows, codes = warehouse_rows(spark, tables_dir)
    return _fit_and_publish(spark, root, rows, ["transaction_id"], WAREHOUSE_FEATURES, "warehouse",
                            codes, None, num_trees=num_trees, data=data, fit_rows=fit_rows)


def trained_warehouse(spark: SparkSession, tables_dir: str, num_trees: int = 100) -> Trained:
    """The saved models if they were fitted to the folder's present data, else newly fitted ones."""
    data = _fingerprint(spark, tables_dir, WAREHOUSE_INPUTS)
    return (_load(spark, _models_root(spark, "warehouse", tables_dir, num_trees), data)
            or train_warehouse(spark, tables_dir, num_trees=num_trees))


def backtest_fraud_models(spark: SparkSession, tables_dir: str, output_dir: str | None = None, num_trees: int = 100,
                          fit_rows: int | None = None) -> DataFrame:
    """Test the warehouse models on each quarter but the first, fitted anew to all earlier ones; a row per quarter and model.

    Without a fraud or a legitimate row to learn from, a quarter has no quality values.
    """
    wh = Warehouse.read(spark, tables_dir)
    codes = features.codes_as_dict(features.fit_label_codes(frames.text_values(wh)))
    rows = features.warehouse_features(frames.model_frame(wh, also=("transaction_timestamp",)), codes)
    rows = storage.saved(rows.select("transaction_id", "features", "label", F.trunc("transaction_timestamp", "quarter").alias("quarter")))
    counts = rows.groupBy("quarter").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("fraud")).orderBy("quarter").collect()
    out, train_rows, train_fraud = [], 0, 0
    for n, quarter in enumerate(counts):
        if n:
            quality = dict.fromkeys(MODEL_NAMES, (None,) * 4)
            if 0 < train_fraud < train_rows:
                parts = rows.where(F.col("quarter") <= quarter.quarter).withColumn("split", F.when(F.col("quarter") < quarter.quarter, "train").otherwise("test"))
                quality = _test_quality(parts, num_trees, fit_rows)
            out += [(quarter.quarter, name, train_rows, quarter.rows, quarter.fraud, *quality[name]) for name in MODEL_NAMES]
        train_rows, train_fraud = train_rows + quarter.rows, train_fraud + quarter.fraud
    root = output_dir or f"{storage.shared_dir(spark)}/backtest"
    run = storage.publish(spark, root, {"backtest": spark.createDataFrame(
        out, "quarter date, model string, train_rows long, test_rows long, test_fraud long, test_auc double, "
             "fraud_precision double, fraud_recall double, fraud_f1 double")})
    return spark.read.parquet(f"{root}/run={run}/backtest")


def _test_quality(parts: DataFrame, num_trees: int, fit_rows: int) -> dict[str, tuple]:
    """For both models, fitted to the train rows of ``parts``: AUC, precision, recall and F1 of fraud on the test rows."""
    keys = ["transaction_id"]
    lr, rf, _, _ = fit_models(parts, keys, len(WAREHOUSE_FEATURES), "warehouse", num_trees, fit_rows)
    test = parts.where(F.col("split") == "test")
    found = {}
    for name, model in zip(MODEL_NAMES, (lr, rf)):
        scored = storage.saved(models.score(model, test, name, [*keys, "label"]))
        auc = metrics.roc_auc_value(scored, "probability", "label").first()
        counts = metrics.confusion_counts(scored.select((F.col("label") == 1.0).alias("actual"), (F.col("prediction") == 1).alias("predicted")),
                                          "actual", "predicted")
        fraud = next(r for r in metrics.report_rows(counts) if r[0] == "Fraud")
        found[name] = (auc["auc"] if auc else None, *fraud[1:4])
    return found


def _calibration(spark: SparkSession, tables_dir: str) -> str:
    return f"{storage.shared_dir(spark)}/calibrations/{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def calibrate_fraud_models(spark: SparkSession, tables_dir: str, num_trees: int = 100) -> DataFrame:
    """Map both models' scores of the test rows to fraud probabilities by isotonic regression.

    Equal scores meet as one weighted point.  The fitted curves are saved
    for ``calibrated``; returns model, transaction_id, score and probability.
    """
    scores = (trained_warehouse(spark, tables_dir, num_trees).table(spark, "scores")
              .select("model", "transaction_id", "label", F.col("probability").alias("score")))
    root, run = _calibration(spark, tables_dir), storage.new_run_id()
    for name in MODEL_NAMES:
        points = scores.where(F.col("model") == name).groupBy("score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
        IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(points).write().save(f"{root}/curves-{run}/{name}")
    storage.commit(spark, root, run, [])
    return calibrated(spark, tables_dir, scores)


def calibrated(spark: SparkSession, tables_dir: str, scores: DataFrame) -> DataFrame:
    """Add ``probability`` to scores (``model``, ``transaction_id``, ``score``) by the newest calibration for ``tables_dir``."""
    root = _calibration(spark, tables_dir)
    run = storage.committed_runs(spark, root)[-1]
    parts = [IsotonicRegressionModel.load(f"{root}/curves-{run}/{name}").setPredictionCol("probability")
             .transform(scores.where(F.col("model") == name)) for name in MODEL_NAMES]
    return parts[0].unionByName(parts[1]).select("model", "transaction_id", "score", "probability")


def warehouse_fraud_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate both warehouse models; one metrics row per model."""
    return train_warehouse(spark, tables_dir).table(spark, "metrics")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = warehouse_rows(spark, tables_dir)
    # Saved first, as the split reads its rows three times.
    return split.stratified_split(storage.saved(rows.select("transaction_id", "label")), "label", "transaction_id") \
        .select("transaction_id", "label", "split")


def train_test_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = stratified_split(spark, tables_dir)
    tagged = parts.withColumn("_parts", F.array(F.lit("all"), F.col("split")))
    return (tagged.select(F.explode("_parts").alias("part"), "label")
            .groupBy("part").agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col("label") == 1.0).alias("fraud_cases"))
            .withColumn("fraud_rate", rounded_ratio("fraud_cases", "rows", 2, 100)))


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = stratified_split(spark, tables_dir)
    w = split.class_weights(parts.where(F.col("split") == "train"))
    rows = [(float(c), int(m), float(x)) for c, (x, m) in sorted(w.items())]
    return spark.createDataFrame(rows, "label double, train_rows long, weight double")


def logistic_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_warehouse(spark, tables_dir).table(spark, "coefficients")


def score_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_warehouse(spark, tables_dir).table(spark, "scores")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_warehouse(spark, tables_dir).table(spark, "feature_importance").orderBy("rank")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = trained_warehouse(spark, tables_dir).table(spark, "scores")
    aucs = metrics.roc_auc_value(scored, "probability", "label", ["model"])
    rows = scored.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"))
    return rows.join(aucs, "model", "left").select("model", "test_rows", F.col("auc").alias("test_auc"))


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the fitted forests of both presets: trees, nodes, depth, training rows and those that the forest learned from."""
    out = []
    for preset, trained in (("warehouse", trained_warehouse(spark, tables_dir)),
                            ("balance_log", trained_balance_log(spark, tables_dir))):
        rf = trained.rf
        train_rows = trained.table(spark, "split").where(F.col("split") == "train").count()
        params = models.FOREST_PRESETS[preset]
        out.append((preset, rf.getNumTrees, int(rf.totalNumNodes),
                    max(t.depth for t in rf.trees), params["maxDepth"], params["minInstancesPerNode"],
                    int(train_rows), trained.forest_rows))
    return spark.createDataFrame(out, "preset string, num_trees int, total_nodes int, deepest_tree int, "
                                      "max_depth int, min_instances_per_node int, train_rows long, forest_rows long")


def forest_tree_depths(spark: SparkSession, tables_dir: str, num_trees: int = 100) -> DataFrame:
    """Depth, nodes and leaves of every tree of the warehouse forest, and the rows of its training part."""
    trained = trained_warehouse(spark, tables_dir, num_trees)
    train_rows = trained.table(spark, "split").where("split = 'train'").count()
    trees = [(i, t.depth, t.numNodes, (t.numNodes + 1) // 2, train_rows) for i, t in enumerate(trained.rf.trees)]
    return spark.createDataFrame(trees, "tree int, depth int, nodes long, leaves long, train_rows long")


def score_new_transactions(spark: SparkSession, tables_dir: str, model: str = "logistic_regression",
                           output_dir: str | None = None, model_tables_dir: str | None = None,
                           num_trees: int = 100) -> DataFrame:
    """Score every transaction of ``tables_dir`` with a saved model and its saved codes.

    The model is the newest committed training on ``model_tables_dir``
    (default: the same folder), whatever arrived there since; it is trained
    first only if there is none.  Rows whose
    text has no saved code, or that lack a feature, go to a reject table
    instead of being guessed; the scores are written and returned.
    """
    source = model_tables_dir or tables_dir
    trained = (_load(spark, _models_root(spark, "warehouse", source, num_trees))
               or train_warehouse(spark, source, num_trees=num_trees))
    root = output_dir or f"{storage.shared_dir(spark)}/scores"
    frame = frames.model_frame(Warehouse.read(spark, tables_dir), with_label=False)
    coded = features.apply_codes(features.with_risk_flags(frame), trained.codes)
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in trained.feature_names])
    checked = coded.withColumn("reason", F.when(missing != "", F.concat(F.lit("no value or code: "), missing)))
    good = checked.where(F.col("reason").isNull()).withColumn(
        "features", F.array(*[F.col(c).cast("double") for c in trained.feature_names]))
    rejects = checked.where(F.col("reason").isNotNull()).select("transaction_id", "reason")
    chosen = trained.lr if model == "logistic_regression" else trained.rf
    scores = models.score(chosen, good, model, ["transaction_id"]).drop("model")
    run = storage.publish(spark, root, {"scores": scores, "rejects": rejects})
    return spark.read.parquet(f"{root}/run={run}/scores")


# ------------------------------------------------------------ balance log

def kept_balance_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = export.read_balance_log(spark, table_path(tables_dir, "balance_log"))
    kept, _ = ingest.split_balance_log(log)
    return kept


def balance_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.balance_features(kept_balance_log(spark, tables_dir)).select("features", "label")


def train_balance_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      num_trees: int = 100) -> Trained:
    root = output_dir or _models_root(spark, "balance_log", tables_dir, num_trees)
    data = _fingerprint(spark, tables_dir, ["balance_log"])
    log = export.read_balance_log(spark, table_path(tables_dir, "balance_log"))
    kept, quarantine = ingest.split_balance_log(log)
    threshold = features.interpolated_quantile(kept, "amount", 0.95)
    codes = features.fit_type_codes(kept)
    rows = with_copy_key(features.balance_features(kept, threshold, codes),
                         [f.name for f in kept.schema.fields])
    return _fit_and_publish(spark, root, rows, ["row_hash", "row_hash2", "copy_index"],
                            BALANCE_LOG_FEATURES, "balance_log", codes, threshold,
                            extra_tables={"quarantine": quarantine}, num_trees=num_trees, data=data)


def trained_balance_log(spark: SparkSession, tables_dir: str, num_trees: int = 100) -> Trained:
    data = _fingerprint(spark, tables_dir, ["balance_log"])
    return (_load(spark, _models_root(spark, "balance_log", tables_dir, num_trees), data)
            or train_balance_log(spark, tables_dir, num_trees=num_trees))


def balance_log_fraud_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_balance_log(spark, tables_dir).table(spark, "metrics")
