"""Feature encoding: scaled numeric columns followed by one-hot categorical columns, fitted on training rows only."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from laytime.functions import features
from laytime.functions.features import FUEL_COL, WEATHER_COL
from laytime.functions.numbers import double, is_finite, alias_exprs
from laytime.functions.text import string_literal
from laytime.operators.quantiles import (
    Distribution,
    interpolate,
    compute_distributions,
    medians,
    quantile_ranks,
)
from laytime.schema import FIELDS, MISSING
from laytime.session import materialize, run_concurrently

# The numeric and categorical input columns of each variant, in order.
MODEL_INPUTS = {
    "standard": (features.BASELINE_NUMERIC_COLS, features.BASELINE_CATEGORICAL_COLS),
    "robust": (features.EXTENDED_NUMERIC_COLS, features.EXTENDED_CATEGORICAL_COLS),
}


class EncodedFeature(NamedTuple):
    """Metadata for one position in the feature vector."""

    feature_name: str
    source_column: str
    category_value: str | None


class ScalingStats(NamedTuple):
    """A column's median, and its centring and scaling statistics after median imputation."""

    missing_rows: int
    fill_value: float
    mean: float
    standard_scale: float
    q25: float
    q75: float
    robust_scale: float


@dataclass(frozen=True)
class Encoder:
    """The centre and scale of each numeric column, and the sorted levels of each categorical column."""

    centres: dict[str, float]
    scales: dict[str, float]
    levels: dict[str, list[str]]

    def positions(self) -> list[EncodedFeature]:
        """Return the metadata for each position in the feature vector, in order."""
        numeric_features = [EncodedFeature(name, name, None) for name in self.centres]
        return numeric_features + [
            EncodedFeature(f"{name}_{value}", name, value)
            for name, values in self.levels.items()
            for value in values
        ]

    def feature_info(self) -> dict[str, Any]:
        """Return the feature lists and input width to publish alongside a model."""
        return {
            "numeric_features": list(self.centres),
            "categorical_features": list(self.levels),
            "all_features": [*self.centres, *self.levels],
            "encoded_features": [feature.feature_name for feature in self.positions()],
            "input_width": len(self.positions()),
        }

    def numbers(self) -> str:
        """Build the SQL array of scaled numeric features. Missing values are imputed with the column's centre.

        A single lambda scales all columns: one expression per column would compile to a method too large for
        the JVM to optimize.
        """
        values_sql = ", ".join(f"double({name})" for name in self.centres)
        centres_sql = ", ".join(map(double, self.centres.values()))
        scales_sql = ", ".join(double(self.scales[name]) for name in self.centres)
        scaled_sql = f"IF({is_finite('value')}, (value - array({centres_sql})[at]) / array({scales_sql})[at], 0D)"
        return f"transform(array({values_sql}), (value, at) -> {scaled_sql})"

    def codes(self) -> dict[str, str]:
        """Build the SQL for each categorical column's 1-based level index. Unseen values map to 0."""

        def build_code_sql(name: str, values: list[str]) -> str:
            levels_sql = (
                f"from_json({string_literal(json.dumps(values))}, 'array<string>')"
            )
            return f"int(array_position({levels_sql}, coalesce({name}, '{MISSING}')))"

        return {
            name: build_code_sql(name, values)
            for name, values in self.levels.items()
            if values
        }

    def features(self, numbers: str, codes: Mapping[str, str]) -> str:
        """Build the ``features`` SQL from scaled values and category codes. Unseen categories encode as all zeros."""
        one_hot_exprs = [
            _one_hot_sql(code, len(self.levels[name])) for name, code in codes.items()
        ]
        return f"concat({', '.join([numbers, *one_hot_exprs])}) AS features"


def _one_hot_sql(code: str, num_levels: int) -> str:
    """Build SQL that one-hot encodes ``code`` by slicing a constant array of zeros with a one in the middle."""
    padded_array = f"concat(array_repeat(0D, {num_levels}), array(1D), array_repeat(0D, {num_levels}))"
    return f"slice({padded_array}, {num_levels + 2} - {code}, {num_levels})"


def collect_category_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the distinct values of each column in code point order, treating null as 'missing'."""
    values_sql = ", ".join(f"coalesce({name}, '{MISSING}')" for name in columns)
    distinct_values = (
        df.selectExpr(f"posexplode(array({values_sql}))").distinct().collect()
    )
    return {
        name: sorted(value for pos, value in distinct_values if pos == index)
        for index, name in enumerate(columns)
    }


def compute_scaling_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalingStats]:
    """Compute each column's statistics after median imputation, without rescanning the data."""

    def get_required_ranks(valid_count: int, missing_count: int) -> set[int]:
        quartile_ranks = {
            _get_rank_before_imputation(rank, valid_count, missing_count)
            for rank in quantile_ranks(valid_count + missing_count, (0.25, 0.75))
        }
        return quantile_ranks(valid_count, [0.5]) | (quartile_ranks - {None})

    return {
        name: _compute_imputed_stats(dist)
        for name, dist in zip(
            columns, compute_distributions(df, columns, get_required_ranks)
        )
    }


def _get_rank_before_imputation(
    rank: int, valid_count: int, missing_count: int
) -> int | None:
    """Map a rank after median imputation to its original rank. Imputed rows sort in the middle and map to None."""
    if rank < valid_count // 2:
        return rank
    return rank - missing_count if rank >= valid_count // 2 + missing_count else None


def _compute_imputed_stats(dist: Distribution) -> ScalingStats:
    if not dist.count:
        return ScalingStats(dist.missing, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0)
    median = dist.quantile(0.5)
    total_count = dist.count + dist.missing

    def get_value_at_rank(rank: int) -> float:
        original_rank = _get_rank_before_imputation(rank, dist.count, dist.missing)
        return median if original_rank is None else dist.ranked[original_rank]

    q25 = interpolate(get_value_at_rank, total_count, 0.25)
    q75 = interpolate(get_value_at_rank, total_count, 0.75)
    delta = median - dist.mean
    imputed_fraction = dist.missing / total_count
    std = math.sqrt(
        (dist.squares + delta * delta * dist.count * imputed_fraction) / total_count
    )
    return ScalingStats(
        dist.missing,
        median,
        dist.mean + delta * imputed_fraction,
        std or 1.0,
        q25,
        q75,
        q75 - q25 or 1.0,
    )


def fit_standard_encoder(
    train: DataFrame, numbers: Sequence[str], categories: Sequence[str]
) -> Encoder:
    """Fit an encoder that centres on the mean and scales by the population standard deviation."""
    distributions, levels = run_concurrently(
        train.sparkSession,
        lambda: compute_distributions(train, numbers),
        lambda: collect_category_levels(train, categories),
    )
    centres = {name: dist.mean or 0.0 for name, dist in zip(numbers, distributions)}
    return Encoder(
        centres,
        {name: dist.std() or 1.0 for name, dist in zip(numbers, distributions)},
        levels,
    )


def fit_robust_encoder(
    train: DataFrame, numbers: Sequence[str], categories: Sequence[str]
) -> Encoder:
    """Fit an encoder that centres on the median and scales by the interquartile range."""
    scaling_stats, levels = run_concurrently(
        train.sparkSession,
        lambda: compute_scaling_stats(train, numbers),
        lambda: collect_category_levels(train, categories),
    )
    centres = {name: stats.fill_value for name, stats in scaling_stats.items()}
    return Encoder(
        centres,
        {name: stats.robust_scale for name, stats in scaling_stats.items()},
        levels,
    )


@dataclass(frozen=True)
class FeatureRecipe:
    """Feature engineering for either the 'standard' baseline set or the 'robust' production set.

    Columns in ``left_out`` are excluded from the model input but are still used to derive other features.
    """

    variant: str
    medians: dict[str, float | None]
    left_out: Sequence[str] = ()

    @classmethod
    def fit(cls, shipments: DataFrame, variant: str) -> "FeatureRecipe":
        """Compute the medians that the variant uses to impute missing values."""
        if variant == "standard":
            return cls(
                variant,
                medians(
                    features.with_baseline_features(shipments),
                    features.BASELINE_IMPUTED_COLS,
                ),
            )
        if variant == "robust":
            return cls(variant, medians(shipments, (WEATHER_COL, FUEL_COL)))
        raise ValueError(f"Unknown feature variant {variant!r}.")

    @property
    def inputs(self) -> tuple[str, ...]:
        """The raw fields followed by the variant's derived features."""
        return (
            *FIELDS,
            *(
                features.BASELINE_FEATURES
                if self.variant == "standard"
                else features.EXTENDED_FEATURES
            ),
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Add the variant's features. The baseline imputes after deriving them; production imputes before."""
        if self.variant == "standard":
            return features.impute_missing(
                features.with_baseline_features(df), self.medians
            )
        return features.with_extended_features(df, self.medians)

    def fit_preprocessor(self, train: DataFrame) -> "Preprocessor":
        """Fit the variant's encoder on raw training shipments."""
        fit_encoder = (
            fit_standard_encoder if self.variant == "standard" else fit_robust_encoder
        )
        input_cols = (
            [name for name in names if name not in self.left_out]
            for names in MODEL_INPUTS[self.variant]
        )
        return Preprocessor(self, fit_encoder(self.derive(train), *input_cols))

    @classmethod
    def layout(cls, train: DataFrame, variant: str) -> Encoder:
        """Build an encoder with the variant's feature layout but no scaling. Only categorical columns are scanned."""
        numeric_cols, categorical_cols = MODEL_INPUTS[variant]
        levels = collect_category_levels(
            cls(variant, dict.fromkeys((WEATHER_COL, FUEL_COL))).derive(train),
            categorical_cols,
        )
        return Encoder(
            dict.fromkeys(numeric_cols, 0.0), dict.fromkeys(numeric_cols, 1.0), levels
        )


@dataclass(frozen=True)
class Preprocessor:
    """The fitted transformation from raw fields to model input. Applying it is a plain projection."""

    recipe: FeatureRecipe
    encoder: Encoder

    def encode(self, shipments: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the encoded ``features`` of stored shipments."""
        return self._with_features(self.recipe.derive(shipments), passthrough_cols)

    def encode_stored(self, shipments: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Like ``encode``, but materialized. Stores one code per categorical column, regardless of cardinality."""
        codes = self.encoder.codes()
        indexed_df = self.recipe.derive(shipments).selectExpr(
            *passthrough_cols,
            *alias_exprs({"numbers": self.encoder.numbers(), **codes}),
        )
        return materialize(indexed_df).selectExpr(
            *passthrough_cols, self.encoder.features("numbers", dict(zip(codes, codes)))
        )

    def encode_requests(self, requests: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Like ``encode``, but for live requests, which the production variant imputes with the training medians."""
        if self.recipe.variant == "standard":
            return self.encode(requests, *passthrough_cols)
        train_medians = self.recipe.medians | self.encoder.centres
        return self._with_features(
            features.with_extended_features(requests, train_medians, include_zero=True),
            passthrough_cols,
        )

    def _with_features(
        self, derived_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        return derived_df.selectExpr(
            *passthrough_cols,
            self.encoder.features(self.encoder.numbers(), self.encoder.codes()),
        )

    def to_document(self) -> dict[str, Any]:
        """Return the fitted values as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "Preprocessor":
        """Restore a preprocessor from the output of ``to_document``."""
        return cls(FeatureRecipe(**document["recipe"]), Encoder(**document["encoder"]))
