"""Build and parse the metadata document used to serve a trained model."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from laytime import __version__
from laytime.functions.decisions import DEFAULT_THRESHOLD
from laytime.functions.numbers import alias_exprs
from laytime.functions.text import (
    json_array_length,
    json_value,
    add_pushdown_barrier,
    with_json_object,
)

_METRICS_SCHEMA = "struct<accuracy double, precision double, recall double, f1_score double, auc double>"
METADATA_SCHEMA = f"""
    project_info struct<version string, date_created string>,
    data_info struct<val_samples bigint, test_samples bigint>,
    best_model struct<
        name string,
        optimal_threshold double,
        validation_metrics {_METRICS_SCHEMA},
        test_metrics {_METRICS_SCHEMA},
        confusion_matrix struct<
            true_negatives bigint, false_positives bigint, false_negatives bigint, true_positives bigint>>,
    model_comparison array<struct<Model string, `Val F1` double, `Val AUC` double>>
"""

# Registry metadata comes from other runs, so any field may have any JSON type.
_SERVING_FIELDS_SCHEMA = """
    project_info: struct<version: string>,
    preprocessing: struct<class_weights: struct<`1`: string>, numeric_features: string>,
    best_model: struct<name: string, optimal_threshold: string, test_metrics: struct<recall: string>>,
    model_comparison: string
"""

Metrics = Mapping[str, Any]


def project_info() -> dict[str, str]:
    """Build the ``project_info`` entry with the library version and UTC creation timestamp."""
    return {
        "version": __version__,
        "date_created": f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}",
    }


def build_metrics_entry(metrics: Metrics) -> dict[str, float | None]:
    """Map evaluation metrics to their field names in the metadata schema."""
    return {
        name: metrics[name] for name in ("accuracy", "precision", "recall", "auc")
    } | {"f1_score": metrics["f1"]}


def build_best_model_entry(
    name: str, threshold: float, val_metrics: Metrics, test_metrics: Metrics
) -> dict[str, Any]:
    """Build the ``best_model`` entry with the model name, threshold, metrics and test confusion matrix."""
    return {
        "name": name,
        "optimal_threshold": threshold,
        "validation_metrics": build_metrics_entry(val_metrics),
        "test_metrics": build_metrics_entry(test_metrics),
        "confusion_matrix": {
            "true_negatives": test_metrics["tn"],
            "false_positives": test_metrics["fp"],
            "false_negatives": test_metrics["fn"],
            "true_positives": test_metrics["tp"],
        },
    }


def build_comparison_entry(
    candidate_metrics: Iterable[Metrics],
) -> list[dict[str, Any]]:
    """Build the ``model_comparison`` entry from each candidate's validation metrics."""
    display_names = {
        "model_name": "Model",
        "f1": "Val F1",
        "recall": "Val Recall",
        "precision": "Val Precision",
        "auc": "Val AUC",
    }
    return [
        {display_name: row[name] for name, display_name in display_names.items()}
        for row in candidate_metrics
    ]


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata document as a single-row DataFrame."""
    return spark.read.json(
        path, schema=METADATA_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def extract_serving_settings(registry: DataFrame) -> DataFrame:
    """Extract each registered model's serving settings. Missing values are null, but the threshold has a default."""
    threshold_expr = json_value("document.best_model.optimal_threshold", "double")
    setting_exprs = {
        "readable": "document IS NOT NULL",
        "version": json_value("document.project_info.version", "string"),
        "display_name": json_value("document.best_model.name", "string"),
        "threshold": f"coalesce({threshold_expr}, {DEFAULT_THRESHOLD}D)",
        "test_recall": json_value("document.best_model.test_metrics.recall", "double"),
        "delayed_weight": json_value(
            "document.preprocessing.class_weights.`1`", "double"
        ),
        "numeric_features": json_array_length(
            "document.preprocessing.numeric_features"
        ),
        "models_compared": json_array_length("document.model_comparison"),
    }
    parsed_df = with_json_object(registry, "metadata", _SERVING_FIELDS_SCHEMA)
    return add_pushdown_barrier(
        parsed_df.selectExpr("model_name", "family", *alias_exprs(setting_exprs))
    )
