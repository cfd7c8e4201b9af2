"""Model persistence. A bundle is a folder with a preprocessor, one or more named models, and their metadata."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from laytime.functions.decisions import MEETS_THRESHOLD, DEFAULT_THRESHOLD
from laytime.models.base import Model
from laytime.models.boosting import BoostedModel
from laytime.models.forest_model import ForestModel
from laytime.models.network import NetworkModel
from laytime.operators.encoding import Preprocessor
from laytime.operators.ensembles import build_candidate_expressions
from laytime.session import materialize, map_concurrently
from laytime.sources.documents import (
    exists,
    find_latest_completed,
    read_json,
    write_json,
)

RELOAD_TOLERANCE = 0.0001
# ``best_model`` metadata fields for a model evaluated without threshold calibration.
UNCALIBRATED = {"optimal_threshold": 0.5, "decision_rule": "above"}

_DECISION_RULES = {"at_or_above": MEETS_THRESHOLD, "above": "probability > threshold"}
_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (BoostedModel, ForestModel, NetworkModel)
}


@dataclass(frozen=True)
class ModelBundle:
    """The artifacts needed for scoring. ``metadata['best_model']`` holds the selected model's name and decision rule."""

    preprocessor: Preprocessor
    models: Mapping[str, Model]
    metadata: Mapping[str, Any]

    @property
    def name(self) -> str:
        """The name of the selected model or ensemble strategy."""
        return self.metadata["best_model"]["name"]

    @property
    def threshold(self) -> float:
        """The probability threshold for classifying a shipment as delayed."""
        return self.metadata["best_model"].get("optimal_threshold", DEFAULT_THRESHOLD)

    @property
    def tree_model(self) -> BoostedModel | ForestModel | None:
        """The first tree-based model in the bundle, if any."""
        return next(
            (
                model
                for model in self.models.values()
                if isinstance(model, BoostedModel | ForestModel)
            ),
            None,
        )

    def score(
        self, encoded_df: DataFrame, preferred_model: str | None = None
    ) -> DataFrame:
        """Replace ``features`` with ``probability``, ``threshold``, ``is_delayed`` and ``model_name``.

        Applies the decision rule that the model or ensemble was evaluated with. Uses ``preferred_model``
        if it is a member or strategy of a saved ensemble, or was saved with its own threshold;
        otherwise falls back to the best model.
        """
        weights = self.metadata.get("ensemble_weights")
        candidate_exprs = build_candidate_expressions(weights) if weights else {}
        thresholds = dict.fromkeys(candidate_exprs, 0.5) | self.metadata.get(
            "other_thresholds", {}
        )
        model_name = preferred_model if preferred_model in thresholds else self.name
        rule = self.metadata["best_model"].get("decision_rule", "at_or_above")
        probability_expr, is_delayed_expr = candidate_exprs.get(
            model_name, (f"`{model_name}`", _DECISION_RULES[rule])
        )
        scoring_bundle = (
            replace(self, models={model_name: self.models[model_name]})
            if model_name in self.models
            else self
        )
        scored_df = scoring_bundle.score_members(encoded_df).withColumns(
            {
                "probability": expr(probability_expr),
                "threshold": lit(float(thresholds.get(model_name, self.threshold))),
            }
        )
        return scored_df.withColumns(
            {"is_delayed": expr(is_delayed_expr), "model_name": lit(model_name)}
        ).drop(*scoring_bundle.models)

    def score_members(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``features`` with one probability column per model."""
        for name, model in self.models.items():
            encoded_df = model.score(encoded_df).withColumnRenamed("probability", name)
        return encoded_df.drop("features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle to ``folder``, overwriting any existing one.

        The first and last files written share a ``save_id``, so ``load`` can detect an interrupted
        save and never mixes new artifacts with old ones.
        """
        save_marker = {"save_id": uuid.uuid4().hex}
        write_json(
            spark,
            f"{folder}/preprocessor.json",
            self.preprocessor.to_document() | save_marker,
        )
        write_json(
            spark,
            f"{folder}/feature_info.json",
            self.preprocessor.encoder.feature_info(),
        )
        saved_models = {}
        for name, model in self.models.items():
            # The first model uses a fixed path so that a later run's best model overwrites it.
            saved_models[name] = {
                "kind": type(model).__name__,
                "path": f"models/{name if saved_models else 'main'}",
            }
            model.save(spark, f"{folder}/{saved_models[name]['path']}")
        write_json(
            spark,
            f"{folder}/metadata.json",
            {**self.metadata, "saved_models": saved_models, **save_marker},
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether a save to ``folder`` has ever completed."""
        return exists(spark, f"{folder}/metadata.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        """Load a saved bundle, raising an error if any artifact is missing."""
        metadata = read_json(spark, f"{folder}/metadata.json")
        models = {
            name: _MODEL_CLASSES[entry["kind"]].load(spark, f"{folder}/{entry['path']}")
            for name, entry in metadata["saved_models"].items()
        }
        preprocessor_doc = read_json(spark, f"{folder}/preprocessor.json")
        if preprocessor_doc["save_id"] != metadata["save_id"]:
            raise ValueError(f"The last save into {folder} did not finish.")
        return cls(Preprocessor.from_document(preprocessor_doc), models, metadata)


@dataclass(frozen=True)
class ModelRegistry:
    """A folder of versioned model bundles with a pointer to the serving version."""

    spark: SparkSession
    folder: str

    def serving(self) -> dict[str, Any]:
        """Return the serving ``version`` and its promotion notes, or an empty dict if none has been promoted."""
        path = f"{self.folder}/serving.json"
        return read_json(self.spark, path) if exists(self.spark, path) else {}

    def serving_folder(self) -> str | None:
        """Return the path of the serving bundle, if any."""
        serving_info = self.serving()
        return self.folder_of(serving_info["version"]) if serving_info else None

    def folder_of(self, version: int) -> str:
        """Return the bundle path for ``version``."""
        return f"{self.folder}/versions/{version}"

    def next_version(self) -> int:
        """Return the version number that ``add`` will assign next."""
        return 1 + (
            find_latest_completed(
                self.spark, f"{self.folder}/versions", "metadata.json"
            )
            or 0
        )

    def add(self, bundle: ModelBundle) -> int:
        """Save a bundle as the next version, leaving the earlier ones in place."""
        version = self.next_version()
        bundle.save(self.spark, self.folder_of(version))
        return version

    def promote(self, version: int, **notes: Any) -> None:
        """Check that ``version`` loads, then make it the serving version. Promote an earlier one to roll back."""
        ModelBundle.load(self.spark, self.folder_of(version))
        write_json(
            self.spark, f"{self.folder}/serving.json", {"version": version, **notes}
        )


def compare_after_reload(
    fitted_bundle: ModelBundle, folder: str, shipments_df: DataFrame, model_name: str
) -> DataFrame:
    """Compare one model's probabilities for raw shipments before and after reloading it from ``folder``."""
    scored_df = shipments_df
    for stage, bundle in (
        ("before", fitted_bundle),
        ("after", ModelBundle.load(shipments_df.sparkSession, folder)),
    ):
        encoded_df = bundle.preprocessor.encode(
            scored_df.selectExpr("*", "struct(*) AS _raw"), "_raw"
        )
        scored_df = (
            bundle.models[model_name]
            .score(encoded_df)
            .selectExpr("_raw.*", f"probability AS probability_{stage}")
        )
    return materialize(
        scored_df.selectExpr(
            "shipment_id",
            "delayed",
            "probability_before",
            "probability_after",
            f"abs(probability_after - probability_before) < {RELOAD_TOLERANCE}D AS passed",
        )
    )


def save_and_verify(bundle: ModelBundle, folder: str, shipments_df: DataFrame) -> None:
    """Save a bundle and raise an error unless every model's scores match within tolerance after reloading."""
    spark = shipments_df.sparkSession
    bundle.save(spark, folder)

    def count_mismatches(model_name: str) -> int:
        return (
            compare_after_reload(bundle, folder, shipments_df, model_name)
            .where("NOT passed")
            .count()
        )

    mismatches = dict(
        zip(bundle.models, map_concurrently(spark, count_mismatches, bundle.models))
    )
    write_json(spark, f"{folder}/reload_check.json", {"mismatches": mismatches})
    if any(mismatches.values()):
        raise RuntimeError(
            f"Models in {folder} score differently after reloading: {mismatches}"
        )
