"""Evaluation queries over the logged predictions in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.evaluation import metrics
from creditloom.sources.inputs import read_input
from creditloom.warehouse.queries import dim_customers


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, Gini, precision, recall and F1."""
    return metrics.model_metrics(read_input(spark, data_dir, "model_scores"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with accuracy and macro/weighted averages."""
    return metrics.classification_report(read_input(spark, data_dir, "model_scores"))


def model_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 in a single pass, for prediction logs too large to rank."""
    return metrics.estimate_auc(read_input(spark, data_dir, "model_scores"))


def model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, for choosing a threshold other than 0.5."""
    return metrics.threshold_sweep(read_input(spark, data_dir, "model_scores"))


def model_metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by acquisition channel, to find where it ranks borrowers poorly."""
    predictions = read_input(spark, data_dir, "model_scores")
    return metrics.metrics_by_segment(
        predictions, dim_customers(spark, data_dir), "acquisition_channel"
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probabilities with observed bad rates, since class balancing can distort calibration."""
    return metrics.compute_calibration(read_input(spark, data_dir, "model_scores"))
