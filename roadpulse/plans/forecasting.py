"""Forecasting jobs: features, splits, boosted trees, graph forecasters and evaluation.

Models are saved under ``<dataset folder>/models``: the boosted pipeline with
its weather-category encoding, and the graph forecaster's weights, optimiser
state and config as a Parquet table plus a JSON document.
"""

from __future__ import annotations


from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import evaluation, features, graphnet, models, outlook
from roadpulse.plans.common import stage, table_dir
from roadpulse.plans.congestion import network_congestion, node_congestion, pushed_network_congestion
from roadpulse.plans.routing import ForecastScores, node_congestion_scores, normalised_adjacency, route_suggestions
from roadpulse.operators.routing import penalty
from roadpulse.functions.columns import clip, round_even
from roadpulse.session import latest_version, publish_version


def _save(spark, data_dir, name, write) -> str:
    return publish_version(spark, table_dir(spark, data_dir, f"models/{name}"), write)


def _saved(spark, data_dir, name) -> str | None:
    return latest_version(spark, table_dir(spark, data_dir, f"models/{name}"))


def _save_json(spark, data_dir, name, doc) -> None:
    _save(spark, data_dir, name, lambda path: models.save_json(spark, path, doc))


# Feature table and split ------------------------------------------------------

def _category_codes(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "weather_category_codes",
                 lambda: features.category_codes(network_congestion(spark, data_dir)))


def congestion_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36 features and target per minute of the fused network table."""
    return stage(spark, data_dir, "congestion_features", lambda: features.congestion_features(
        network_congestion(spark, data_dir), _category_codes(spark, data_dir)))


def chronological_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.8) -> DataFrame:
    """Train and validation minutes of the feature table, in time order."""
    return stage(spark, data_dir, f"feature_split_{train_fraction!r}", lambda: features.chronological_split(
        congestion_feature_table(spark, data_dir).select("minute"), "minute", train_fraction))


# Boosted trees ----------------------------------------------------------------

def boosted_congestion_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on train minutes, save model and encoding, write metrics JSON."""
    model, metrics = models.fit_boosted(congestion_feature_table(spark, data_dir),
                                        chronological_split(spark, data_dir))
    _save(spark, data_dir, "boosted_categories", _category_codes(spark, data_dir).write.parquet)
    _save(spark, data_dir, "boosted", lambda path: model.write().save(path))
    rows = metrics.collect()
    _save_json(spark, data_dir, "boosted_metrics", {f"{r['split']}_{r['metric']}": r["value"] for r in rows})
    return spark.createDataFrame(rows, metrics.schema)


def _boosted_model(spark, data_dir) -> PipelineModel:
    if not _saved(spark, data_dir, "boosted"):
        boosted_congestion_training(spark, data_dir)
    return PipelineModel.load(_saved(spark, data_dir, "boosted"))


def boosted_congestion_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search with time-blocked cross-validation; refit and save the chosen setting."""
    feats = congestion_feature_table(spark, data_dir)
    split = chronological_split(spark, data_dir)
    table, chosen = models.tune_boosted(feats, split)
    train = models.with_split(feats, split).where(~F.col("_is_val"))
    tuned = models.boosted_pipeline(**chosen).fit(train)
    _save(spark, data_dir, "boosted_tuned", lambda path: tuned.write().save(path))
    return table


def congestion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fused minute with the saved boosted model and the category codes saved with it."""
    model = _boosted_model(spark, data_dir)
    codes = spark.read.parquet(_saved(spark, data_dir, "boosted_categories"))
    return stage(spark, data_dir, "boosted_scores", lambda: models.score_boosted(
        model, features.congestion_features(network_congestion(spark, data_dir), codes)), version=_saved(spark, data_dir, "boosted"))


def live_congestion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the readings that cameras push with the model and category codes saved for the landed files."""
    model = _boosted_model(spark, data_dir)
    codes = spark.read.parquet(_saved(spark, data_dir, "boosted_categories"))
    return models.score_boosted(model, features.congestion_features(pushed_network_congestion(spark, data_dir), codes))


def congestion_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network congestion 5, 15, 30 and 60 minutes after every minute; saves a model for each."""
    table, split = congestion_feature_table(spark, data_dir), chronological_split(spark, data_dir)
    fitted = {}
    for horizon in outlook.HORIZONS_MIN:
        fitted[horizon] = outlook.fit_outlook(table, split, horizon)
        _save(spark, data_dir, f"outlook_{horizon}", fitted[horizon].write().save)
    return outlook.congestion_outlook(table, split, fitted)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important features of the saved boosted model."""
    return models.top_features(_boosted_model(spark, data_dir), spark)


# Node series and windows --------------------------------------------------------

def node_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete per-node, per-minute feature vectors and targets."""
    return stage(spark, data_dir, "node_series", lambda: features.node_series(node_congestion(spark, data_dir)))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-step training windows per node."""
    return features.sequence_windows(node_series(spark, data_dir))


def inference_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-step padded windows ending at every node and minute."""
    return features.inference_windows(node_series(spark, data_dir))


def _node_split(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "node_split", lambda: features.chronological_split(
        node_series(spark, data_dir).select("minute"), "minute", 0.8))


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-as-last-step forecast per node, tagged train or validation."""
    def build():
        # The split has one row for each minute.
        p = features.last_values(node_series(spark, data_dir)).join(F.broadcast(_node_split(spark, data_dir)), "minute")
        return p.select(F.lit("persistence").alias("model_name"), "node_id", "minute", "actual", "predicted", "split")
    return stage(spark, data_dir, "persistence_forecast", build)


def _validation(spark, data_dir) -> DataFrame:
    return persistence_forecast(spark, data_dir).where(F.col("split") == "validation")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled error metrics of the persistence forecast over validation minutes."""
    return evaluation.regression_metrics(_validation(spark, data_dir))


def level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-level precision, recall and F1 of the persistence forecast."""
    return evaluation.level_report(_validation(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted congestion levels of the persistence forecast."""
    return evaluation.confusion_matrix(_validation(spark, data_dir))


def residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the persistence forecast per node and minute."""
    return evaluation.residual_series(_validation(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin residual histogram of the persistence forecast."""
    return evaluation.residual_histogram(_validation(spark, data_dir))


# Graph forecasters ----------------------------------------------------------------

def _node_blocks(spark, data_dir) -> DataFrame:
    return stage(spark, data_dir, "node_blocks", lambda: graphnet.node_blocks(
        node_series(spark, data_dir), normalised_adjacency(spark, data_dir)))


def _cutoff_us(spark, data_dir) -> int:
    split = _node_split(spark, data_dir)
    return split.where(F.col("split") == "train").agg(F.max(F.unix_micros("minute"))).first()[0]


def graph_forecaster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the graph forecaster; save weights, optimiser state, config and loss history."""
    state, history = graphnet.train_graph_forecaster(_node_blocks(spark, data_dir), _cutoff_us(spark, data_dir))
    hist = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, val_mae double, "
                                          "learning_rate double")
    weights = spark.createDataFrame(graphnet.state_to_rows(state), "name string, shape array<int>, values array<double>")
    _save_json(spark, data_dir, "graph_config", state["config"])
    _save(spark, data_dir, "graph_weights", weights.write.parquet)
    return spark.read.parquet(_save(spark, data_dir, "graph_loss_history", hist.write.parquet))


def _graph_state(spark, data_dir) -> dict:
    if not _saved(spark, data_dir, "graph_weights"):
        graph_forecaster_training(spark, data_dir)
    rows = spark.read.parquet(_saved(spark, data_dir, "graph_weights")).collect()
    config = spark.read.text(_saved(spark, data_dir, "graph_config")).first()[0]
    return graphnet.rows_to_state(rows, config)


def graph_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-minute congestion per node and minute from the saved graph forecaster."""
    state = _graph_state(spark, data_dir)
    return stage(spark, data_dir, "graph_scores", lambda: graphnet.score_graph_forecaster(
        _node_blocks(spark, data_dir), state), version=_saved(spark, data_dir, "graph_weights"))


def graph_convolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One graph convolution layer (fixed seeded weights) over the node series."""
    return graphnet.graph_convolution(node_series(spark, data_dir), normalised_adjacency(spark, data_dir))


def propagated_feature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twice-propagated lagged features and a linear regressor for next-minute node congestion."""
    def build():
        inputs = models.propagated_inputs(node_series(spark, data_dir), normalised_adjacency(spark, data_dir))
        split = _node_split(spark, data_dir)
        model = models.fit_propagated(inputs, split)
        _save(spark, data_dir, "propagated", lambda path: model.write().save(path))
        return models.score_propagated(model, inputs, split)
    return stage(spark, data_dir, "propagated_scores", build)


def ensemble_node_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend graph-forecast node scores with observed node scores for routing."""
    obs = node_congestion_scores(spark, data_dir)
    g = graph_forecast_scoring(spark, data_dir).select(
        F.col("minute").alias("snapshot_minute"), "node_id", F.col("predicted").alias("_g"))
    inc = network_congestion(spark, data_dir).select(F.col("minute").alias("snapshot_minute"), "incident_count")
    out = obs.join(g, ["snapshot_minute", "node_id"], "left").join(inc, "snapshot_minute", "left")
    blended = round_even(clip(0.6 * F.col("_g") + 0.4 * F.col("score"), 0.0, 1.0), 3)
    has = F.col("_g").isNotNull()
    score = F.when(has, blended).otherwise(F.col("score"))
    out = out.withColumn("_score", score)
    return out.select("snapshot_minute", "node_id", F.col("_score").alias("score"),
                      F.when(has, penalty(F.col("_score"), F.col("incident_count"))).otherwise(F.col("penalty")).alias("penalty"),
                      F.when(has, "ensemble").otherwise("observed").alias("source"))


def forecast_route_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every route request by forecast congestion blended with the observed one, and keep the scores used as a table."""
    blended = ensemble_node_scores(spark, data_dir)
    version = _saved(spark, data_dir, "graph_weights")
    scores = stage(spark, data_dir, "ensemble_node_scores", lambda: blended, version=version)
    return route_suggestions(spark, data_dir, ForecastScores(scores, version))


# Evaluation ----------------------------------------------------------------------

def _available_forecasts(spark, data_dir, include: tuple[str, ...] = ("boosted", "graph")) -> DataFrame:
    rows = _validation(spark, data_dir).select("model_name", "node_id", "minute", "actual", "predicted")
    if "boosted" in include and _saved(spark, data_dir, "boosted"):
        b = congestion_scoring(spark, data_dir).join(
            chronological_split(spark, data_dir).where(F.col("split") == "validation"), "minute")
        rows = rows.unionByName(b.select(F.lit("boosted").alias("model_name"),
                                         F.lit(None).cast("long").alias("node_id"), "minute", "actual", "predicted"))
    if "graph" in include and _saved(spark, data_dir, "graph_weights"):
        cutoff = _cutoff_us(spark, data_dir)
        gr = graph_forecast_scoring(spark, data_dir).where(F.unix_micros("minute") >= F.lit(cutoff))
        rows = rows.unionByName(gr.select("model_name", "node_id", "minute", "actual", "predicted"))
    return rows


def evaluate_forecasts(spark: SparkSession, data_dir: str,
                       include: tuple[str, ...] = ("boosted", "graph")) -> DataFrame:
    """Metrics of every available forecast; writes metrics JSON, confusion and histogram tables."""
    rows = _available_forecasts(spark, data_dir, include).cache()
    metrics = evaluation.metric_rows(rows).collect()
    for name in sorted({r["model_name"] for r in metrics}):
        _save_json(spark, data_dir, f"evaluation/{name}/metrics",
                   {r["metric"]: r["value"] for r in metrics if r["model_name"] == name})
    for name, table in (("confusion_matrix", evaluation.confusion_matrix(rows)), ("residual_histogram", evaluation.residual_histogram(rows))):
        _save(spark, data_dir, f"evaluation/{name}", table.write.partitionBy("model_name").parquet)
    rows.unpersist()
    return spark.createDataFrame(metrics, "model_name string, metric string, value double")


def training_run(spark: SparkSession, data_dir: str, models_to_train: tuple[str, ...] = ("boosted", "graph")) -> DataFrame:
    """Train the chosen models, save them and evaluate them against persistence.

    Fails when a model's inputs are missing instead of training on invented data.
    """
    if "boosted" in models_to_train:
        if congestion_feature_table(spark, data_dir).limit(1).count() == 0:
            raise ValueError("no fused congestion minutes to train the boosted model on")
        boosted_congestion_training(spark, data_dir)
    if "graph" in models_to_train:
        if node_series(spark, data_dir).limit(1).count() == 0:
            raise ValueError("no node series to train the graph forecaster on")
        graph_forecaster_training(spark, data_dir)
    return evaluate_forecasts(spark, data_dir, include=tuple(models_to_train))


