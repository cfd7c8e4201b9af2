"""Threshold calibration for recall-tuned models, and packaging of the best one for serving."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from laytime.functions.decisions import MEETS_THRESHOLD
from laytime.functions.metrics import TOTAL_COUNT, CONFUSION_COLS, metric_select_exprs
from laytime.functions.numbers import double
from laytime.models import catalog
from laytime.models.base import Learner, Model
from laytime.models.store import ModelBundle
from laytime.models.study import Study, score_all
from laytime.operators.curves import calibrate, evaluate
from laytime.operators.splits import SPLITS
from laytime.sources import metadata
from laytime.sources.tables import create_small_table


@dataclass(frozen=True)
class Calibrated:
    """Models fitted on oversampled data, with holdout scores and validation metrics at the best-F1 threshold."""

    study: Study
    models: Mapping[str, Model]
    scores: DataFrame
    validation: Mapping[str, Row]

    @classmethod
    def fit(cls, study: Study, learners: Mapping[str, Learner]) -> "Calibrated":
        """Fit each model and select its best threshold on the validation set."""
        if not study.split.rows("validation"):
            raise ValueError(
                "There are too few labelled shipments to calibrate a threshold."
            )
        models = study.fit(learners, oversampled=True)
        scores_df = score_all(models, study.rows("validation", "test"))
        val_metrics = calibrate(
            scores_df.where("split = 'validation'"), ["model_name"]
        ).collect()
        when_clauses = " ".join(
            f"WHEN '{row.model_name}' THEN {double(row.threshold)}"
            for row in val_metrics
        )
        scores_df = scores_df.selectExpr(
            "*", f"CASE model_name {when_clauses} END AS threshold"
        )
        return cls(
            study, models, scores_df, {row.model_name: row for row in val_metrics}
        )

    def ranking(self) -> list[Row]:
        """Return validation metrics sorted by descending F1, then by model name."""
        return sorted(
            self.validation.values(), key=lambda row: (-row.f1, row.model_name)
        )

    def validation_table(self) -> DataFrame:
        """Return ``ranking`` as a DataFrame with each model's threshold, confusion counts and validation metrics."""
        rows = [
            (
                row.model_name,
                rank,
                row.threshold,
                *(row[col_name] for col_name in CONFUSION_COLS),
                row.auc,
            )
            for rank, row in enumerate(self.ranking(), start=1)
        ]
        schema = "model_name string, rank int, threshold double, tp bigint, fp bigint, fn bigint, tn bigint, auc double"
        return create_small_table(self.scores.sparkSession, rows, schema).selectExpr(
            "model_name",
            "rank",
            "threshold",
            f"{TOTAL_COUNT} AS val_rows",
            "tp + fn AS val_delayed",
            *CONFUSION_COLS,
            *metric_select_exprs("precision", "recall", "f1", prefix="val_"),
            "auc AS val_auc",
        )

    def decisions(self) -> DataFrame:
        """Return each model's probabilities and predictions for the validation and test shipments."""
        return self.scores.selectExpr("*", f"int({MEETS_THRESHOLD}) AS predicted")

    def test_cases(self, model_name: str) -> DataFrame:
        """Return the test shipments scored by the given model."""
        return self.scores.where(f"split = 'test' AND model_name = '{model_name}'")

    def best_bundle(self) -> ModelBundle:
        """Bundle the best model with its preprocessor, threshold and test metrics."""
        best = self.ranking()[0]
        encoder = self.study.preprocessor.encoder
        test_metrics = evaluate(
            self.test_cases(best.model_name), ["model_name"], MEETS_THRESHOLD
        ).first()
        bundle_metadata = {
            "project_info": metadata.project_info(),
            "data_info": data_info(self.study),
            "preprocessing": {
                "oversampled": True,
                "scaling": self.study.recipe.variant,
                "class_weights": dict(zip("01", self.study.class_weights)),
                "numeric_features": list(encoder.centres),
                "categorical_features": list(encoder.levels),
            },
            "best_model": metadata.build_best_model_entry(
                best.model_name, best.threshold, best, test_metrics
            ),
            "model_comparison": metadata.build_comparison_entry(self.ranking()),
        }
        return ModelBundle(
            self.study.preprocessor,
            {best.model_name: self.models[best.model_name]},
            bundle_metadata,
        )


def data_info(study: Study) -> dict[str, Any]:
    """Return a study's split sizes and class balance for its metadata."""
    on_time_count, delayed_count = (
        sum(study.split.rows(split_name, label) for split_name in SPLITS)
        for label in (0, 1)
    )
    return {
        "total_samples": on_time_count + delayed_count,
        "train_samples": study.split.rows("train"),
        "val_samples": study.split.rows("validation"),
        "test_samples": study.split.rows("test"),
        "on_time_samples": on_time_count,
        "delayed_samples": delayed_count,
        "delay_rate": delayed_count / (on_time_count + delayed_count),
    }


def fit_recall_model(
    study: Study, model_name: str = catalog.PRODUCTION_MODEL
) -> Calibrated:
    """Fit and calibrate one of the recall-tuned tree models."""
    return Calibrated.fit(
        study, {model_name: catalog.recall_models(study.class_weights)[model_name]}
    )


def train_production_model(shipments_df: DataFrame) -> ModelBundle:
    """Train the production model on raw shipments and return a bundle that is ready to save."""
    return fit_recall_model(Study.of(shipments_df, "robust")).best_bundle()
