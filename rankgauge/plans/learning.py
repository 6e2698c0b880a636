"""Jobs that train a model, evaluate it on held-out topics, and publish it for reuse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.metric import DEPTHS, MAIN_METRIC
from rankgauge.models.calibration import fit_curves, predict_at_positions
from rankgauge.models.consensus import merge_votes
from rankgauge.models.difficulty import DifficultyModel
from rankgauge.models.expected_scores import expected_average_precision
from rankgauge.models.relevance import RelevanceModel, compute_document_signals
from rankgauge.operators.assessors import get_latest_grades
from rankgauge.operators.colocation import (
    HotKeys,
    detect_campaign_hot_keys,
    materialize_by_topic,
)
from rankgauge.operators.completeness import ranking_sizes
from rankgauge.operators.judgments import (
    get_document_grades,
    is_relevant,
    count_relevant_by_topic,
    with_grades,
)
from rankgauge.operators.pooling import POOL_DEPTH
from rankgauge.operators.rankings import get_top_results, filter_valid_results
from rankgauge.operators.scoring import evaluate_ranked_results
from rankgauge.operators.skew import number_rows
from rankgauge.operators.summaries import with_system_rank
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.sources.reports import Published, publish, publish_table
from rankgauge.sources.versions import resolve_current_version_path
from rankgauge.tuning import in_small_tasks
from rankgauge.workspace import materialize, tidy


def is_training_topic() -> Column:
    """Return whether the row is in the training split: its topic ID ends in an even digit."""
    return F.substring("topic_id", -1, 1).isin(*"02468")


def _relevance_label() -> Column:
    return is_relevant().cast("double").alias("label")


@tidy
def calibrate_runs(
    runs: DataFrame, qrels: DataFrame, output: str, positions: Sequence[int] = DEPTHS
) -> Published:
    """Publish each run's relevance-by-position curve and return predictions at ``positions``."""
    published = publish_table(fit_curves(runs, qrels), output, "coefficients")
    return Published(published.folder, predict_at_positions(published.table, positions))


@tidy
@in_small_tasks
def learn_fusion(
    runs: DataFrame, qrels: DataFrame, output: str, pool_depth: int = POOL_DEPTH
) -> Published:
    """Train a rank fusion model and use it to rank the pooled documents of the held-out topics.

    Publishes the model and the held-out MAP of the fused rankings and of every individual run.
    """
    grades = get_document_grades(qrels)
    topics = materialize(count_relevant_by_topic(grades).select("topic_id"))
    ranked = materialize(get_top_results(runs, pool_depth).join(topics, "topic_id"))
    training = ranked.where(is_training_topic())
    held_out = ranked.where(~is_training_topic())

    examples = with_grades(compute_document_signals(training), grades).withColumn(
        "label", _relevance_label()
    )
    model = RelevanceModel.fit(materialize(examples))
    fused = materialize(_fuse_rankings(held_out, model))
    with publish(runs.sparkSession, output) as report:
        report.add("model", model.save)
        report.csv(
            "held_out_map", _compare_fusion_to_runs(fused, held_out, grades), ["place"]
        )
    return Published(report.folder, fused)


def apply_fusion(
    runs: DataFrame, learned: str, pool_depth: int = POOL_DEPTH
) -> DataFrame:
    """Rank the pooled documents of any topics with the model published by ``learn_fusion``."""
    spark = runs.sparkSession
    model = RelevanceModel.load(
        spark, f"{resolve_current_version_path(spark, learned)}/model"
    )
    return _fuse_rankings(materialize(get_top_results(runs, pool_depth)), model)


def _fuse_rankings(ranked: DataFrame, model: RelevanceModel) -> DataFrame:
    predictions = model.predict(compute_document_signals(ranked))
    scored = materialize(
        predictions.select(*JUDGMENT_KEY, F.col("log_odds").alias("fused_score"))
    )
    return number_rows(scored, ["topic_id"], [F.desc("fused_score"), F.asc("doc_id")])


def _compare_fusion_to_runs(
    fused: DataFrame, ranked: DataFrame, grades: DataFrame
) -> DataFrame:
    """Rank the fusion and each run by MAP over all fused topics, scoring missing topics as 0."""
    depth = MAIN_METRIC.depth
    # Use a null run_id for the fused run so it cannot collide with a real run ID.
    fused_run = fused.withColumn("run_id", F.lit(None)).where(F.col("pos") <= depth)
    columns = [*RANKING_KEY, "pos", "doc_id"]
    n_topics = fused.select("topic_id").distinct().groupBy().count().scalar()
    means = (
        evaluate_ranked_results(
            ranked.select(columns).union(fused_run.select(columns)), grades, [depth]
        )
        .groupBy("run_id")
        .agg(F.sum("ap").alias("ap"))
        .select(
            F.coalesce("run_id", F.lit("learned fusion")).alias("run_id"),
            F.isnull("run_id").alias("is_fusion"),
            (F.col("ap") / n_topics).alias("mean_ap"),
        )
    )
    return with_system_rank(means, "mean_ap")


def _get_scored_results(runs: DataFrame) -> DataFrame:
    """Return results within the average precision cutoff, with each ranking's full ``length``."""
    lengths = ranking_sizes(filter_valid_results(runs)).withColumnRenamed(
        "doc_count", "length"
    )
    return get_top_results(runs, MAIN_METRIC.depth).join(lengths, RANKING_KEY)


@tidy
def learn_difficulty(runs: DataFrame, qrels: DataFrame, output: str) -> Published:
    """Train a model to predict a topic's mean average precision and apply it to held-out topics.

    Publishes the model and its held-out RMSE, alongside a baseline that predicts the training mean.
    """
    ranked = materialize(_get_scored_results(runs))
    labels = materialize(
        evaluate_ranked_results(ranked, get_document_grades(qrels), [MAIN_METRIC.depth])
        .where(F.col("n_relevant") > 0)
        .groupBy("topic_id")
        .agg(F.avg("ap").alias("label"))
    )
    training = labels.where(is_training_topic())
    model = DifficultyModel.fit(ranked, training)
    predictions = materialize(
        model.predict(ranked.where(~is_training_topic()))
        .join(labels, "topic_id")
        .select("topic_id", F.col("label").alias("actual_ap"), "predicted_ap")
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_ap")) ** 2))

    errors = predictions.withColumn(
        "training_mean", training.agg(F.avg("label")).scalar()
    ).agg(
        F.count("*").alias("n_topics"),
        rmse("predicted_ap").alias("model_rmse"),
        rmse("training_mean").alias("constant_rmse"),
    )
    with publish(runs.sparkSession, output) as report:
        report.add("model", model.save)
        report.csv("held_out_error", errors)
    return Published(report.folder, predictions)


def apply_difficulty(runs: DataFrame, learned: str) -> DataFrame:
    """Predict difficulty for judged or unjudged topics with the model from ``learn_difficulty``."""
    spark = runs.sparkSession
    model = DifficultyModel.load(
        spark, f"{resolve_current_version_path(spark, learned)}/model"
    )
    return model.predict(materialize(_get_scored_results(runs)))


@tidy
@in_small_tasks
def rescore_with_predictions(
    runs: DataFrame, qrels: DataFrame, output: str, depth: int = MAIN_METRIC.depth
) -> Published:
    """Score systems, weighting unjudged results by their predicted probability of relevance.

    The returned table has each run's ``unjudged_share``, and its MAP and rank with and without the
    predictions. About 20% of topics, selected by hash, are held out from training. Publishes the
    model, its Brier score on the held-out judged documents, and the predicted judgments.
    """

    def build_features(
        runs: DataFrame, grades: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        signals = compute_document_signals(get_top_results(runs, depth))
        if hot_keys.topics:
            signals = signals.repartition(*JUDGMENT_KEY)
        return signals.join(
            grades.select(*JUDGMENT_KEY, _relevance_label()), JUDGMENT_KEY, "left"
        )

    is_held_out = F.pmod(F.xxhash64("topic_id"), 5) == 0
    grades = materialize(get_document_grades(qrels))
    signals = materialize_by_topic(
        build_features, runs, grades, detect_campaign_hot_keys(runs, grades)
    )
    model = RelevanceModel.fit(signals.where(~is_held_out & F.isnotnull("label")))
    predictions = materialize(model.predict(signals).drop("log_odds"))

    held_out_error = predictions.where(is_held_out & F.isnotnull("label")).agg(
        F.count("*").alias("n_documents"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("model_brier_score"),
        F.var_pop("label").alias("constant_brier_score"),
    )
    unjudged = predictions.where(F.isnull("label")).select(*JUDGMENT_KEY, "probability")
    with publish(runs.sparkSession, output) as report:
        report.add("model", model.save)
        report.csv("held_out_error", held_out_error)
        report.parquet("predicted_judgments", unjudged)

    ranked = signals.select(*JUDGMENT_KEY, F.inline("listings")).select(
        *RANKING_KEY, "pos", "doc_id"
    )
    means = materialize(
        expected_average_precision(ranked, grades, unjudged)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_topics"),
            (F.sum("n_unjudged") / F.sum("n_rows")).alias("unjudged_share"),
            F.avg("ap").alias("mean_ap"),
            F.avg("expected_ap").alias("predicted_mean_ap"),
        )
    )
    predicted_ranks = with_system_rank(
        means, "predicted_mean_ap", name="predicted_place"
    )
    return Published(report.folder, with_system_rank(predicted_ranks, "mean_ap"))


@tidy
def merge_assessments(assessments: DataFrame, output: str) -> Published:
    """Publish consensus judgments and each assessor's reliability."""
    spark = assessments.sparkSession
    judgments, assessors = merge_votes(get_latest_grades(assessments))
    with publish(spark, output) as report:
        path = report.parquet("qrels", judgments)
        report.csv("assessors", assessors, ["assessor_id"])
    return Published(report.folder, spark.read.schema(judgments.schema).parquet(path))
