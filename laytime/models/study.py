"""The split and encoded shipments that a study's models are trained and compared on."""

from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from laytime.models.base import Learner, Model, compute_train_stats
from laytime.models.binning import fit_cut_points
from laytime.models.boosting import Boosting, fit_boosted_models
from laytime.models.forest import Forest
from laytime.models.network import Network
from laytime.operators import oversampling
from laytime.operators.encoding import FeatureRecipe, Preprocessor
from laytime.operators.splits import FOLDS, Split, fit_split
from laytime.session import (
    materialize,
    map_concurrently,
    run_concurrently,
    ensure_min_partitions,
)

TreeLearner = Forest | Boosting


class Fold(NamedTuple):
    """A cross-validation fold's training and held-out rows, with the encoder fitted on the training rows only."""

    number: int
    fit: DataFrame
    held: DataFrame


@dataclass(frozen=True)
class Study:
    """Shipments with their split and preprocessing. Derived tables are computed once, on first use."""

    shipments: DataFrame
    split: Split
    recipe: FeatureRecipe

    @classmethod
    def of(
        cls,
        shipments: DataFrame,
        variant: str,
        *,
        left_out: Sequence[str] = (),
        train_medians: bool = False,
    ) -> "Study":
        """Create a study with the 'standard' or 'robust' features, excluding those in ``left_out``.

        Imputation medians come from all shipments, or from the train split only if ``train_medians`` is set.
        """
        if train_medians:
            split = fit_split(shipments)
            recipe = FeatureRecipe.fit(split.only(shipments, "train"), variant)
        else:
            split, recipe = run_concurrently(
                shipments.sparkSession,
                lambda: fit_split(shipments),
                lambda: FeatureRecipe.fit(shipments, variant),
            )
        return cls(shipments, split, replace(recipe, left_out=left_out))

    @cached_property
    def preprocessor(self) -> Preprocessor:
        """The preprocessor fitted on the full train split."""
        return self.recipe.fit_preprocessor(self.raw("train"))

    @property
    def train_classes(self) -> tuple[int, int]:
        """The counts of on-time and delayed shipments in the train split."""
        return self.split.rows("train", 0), self.split.rows("train", 1)

    @property
    def class_weights(self) -> tuple[float, float]:
        """Balanced class weights for the train split, or equal weights if a class is absent."""
        return self.split.class_weights() or (1.0, 1.0)

    def raw(self, split_name: str) -> DataFrame:
        """Return the unencoded shipments of one split."""
        return self.split.only(self.shipments, split_name)

    def encode(self) -> DataFrame:
        """Return ``shipment_id``, ``split``, ``delayed`` and ``features`` for all labelled shipments."""
        return self.preprocessor.encode(
            self.split.assign(ensure_min_partitions(self.shipments)),
            "shipment_id",
            "split",
            "delayed",
        )

    @cached_property
    def encoded(self) -> DataFrame:
        """The result of ``encode``, materialized for reuse."""
        labelled_df = self.split.assign(ensure_min_partitions(self.shipments))
        return self.preprocessor.encode_stored(
            labelled_df, "shipment_id", "split", "delayed"
        )

    def rows(self, *split_names: str) -> DataFrame:
        """Return the encoded rows of the named splits."""
        return self.encoded.where(f"split IN ({', '.join(map(repr, split_names))})")

    @cached_property
    def synthetic(self) -> DataFrame:
        """The synthetic rows that balance the classes in the train split."""
        return materialize(
            oversampling.generate_synthetic_rows(
                self.rows("train"), *self.train_classes
            )
        )

    @property
    def balanced(self) -> DataFrame:
        """The training rows with the synthetic rows appended."""
        return oversampling.append_synthetic_rows(self.rows("train"), self.synthetic)

    @cached_property
    def folds(self) -> list[Fold]:
        """The cross-validation folds of the train split, each with its own encoding."""
        train_with_folds = materialize(self.split.with_folds(self.raw("train")))

        def encode_fold(fold_id: int) -> Fold:
            preprocessor = self.recipe.fit_preprocessor(
                train_with_folds.where(f"fold != {fold_id}")
            )
            encoded_df = preprocessor.encode_stored(
                train_with_folds, "shipment_id", "delayed", "fold"
            )
            return Fold(
                fold_id,
                encoded_df.where(f"fold != {fold_id}"),
                encoded_df.where(f"fold = {fold_id}"),
            )

        return map_concurrently(self.shipments.sparkSession, encode_fold, range(FOLDS))

    def fit(
        self, learners: Mapping[str, Learner], *, oversampled: bool = False
    ) -> dict[str, Model]:
        """Fit the named learners concurrently on the training rows.

        Networks use the validation rows for early stopping. Tree models share cut points, and boosted models
        with the same seed share passes over the data.
        """
        train = self.balanced if oversampled else self.rows("train")
        validation = self.rows("validation")
        fit_groups = defaultdict(list)
        cut_points = compute_shared_cuts(learners.values(), train)
        for name, learner in learners.items():
            fit_groups[learner.seed if isinstance(learner, Boosting) else name].append(
                name
            )

        def fit_group(names: list[str]) -> dict[str, Model]:
            first = learners[names[0]]
            if isinstance(first, Boosting):
                return dict(
                    zip(
                        names,
                        fit_boosted_models(
                            [learners[name] for name in names], train, cut_points
                        ),
                    )
                )
            if isinstance(first, Forest):
                return {names[0]: first.fit(train, cut_points)}
            return {
                names[0]: (
                    first.fit(train, validation)
                    if isinstance(first, Network)
                    else first.fit(train)
                )
            }

        fitted_models = ChainMap(
            *map_concurrently(train.sparkSession, fit_group, fit_groups.values())
        )
        return {name: fitted_models[name] for name in learners}


def compute_shared_cuts(
    learners: Iterable[Learner], train: DataFrame
) -> np.ndarray | None:
    """Fit cut points once if multiple tree learners need them, since it takes several full scans of ``train``."""
    has_multiple_tree_learners = (
        sum(isinstance(learner, TreeLearner) for learner in learners) > 1
    )
    return (
        fit_cut_points(train, compute_train_stats(train))
        if has_multiple_tree_learners
        else None
    )


def score_all(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Score ``df`` with every model and return the results in long format by ``model_name``, without ``features``."""
    passthrough_cols = [name for name in df.columns if name != "features"]

    def score_model(name: str) -> DataFrame:
        return materialize(
            models[name]
            .score(df)
            .select(lit(name).alias("model_name"), *passthrough_cols, "probability")
        )

    return reduce(
        DataFrame.union, map_concurrently(df.sparkSession, score_model, models)
    )
