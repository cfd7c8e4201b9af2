"""Data preparation jobs: feature engineering, splitting, encoding, PCA and oversampling."""

from pyspark.sql import DataFrame, SparkSession

from laytime.functions import features
from laytime.models.study import Study
from laytime.operators import oversampling
from laytime.operators.components import Components
from laytime.operators.encoding import FeatureRecipe, compute_scaling_stats
from laytime.operators.quantiles import medians
from laytime.operators.splits import SPLITS, fit_split
from laytime.plans.ingest import distinct_requests
from laytime.schema import FIELDS
from laytime.session import new_output_path, map_concurrently, ensure_min_partitions
from laytime.sources.documents import write_json
from laytime.sources.tables import (
    read_table,
    create_small_table,
    write_report,
    write_table,
)

VARIANTS = ("standard", "robust")


def load_study(spark: SparkSession, data_dir: str, variant: str) -> Study:
    """Build a ``Study`` from the shipments table for the 'standard' or 'robust' feature variant."""
    return Study.of(read_table(spark, data_dir, "shipments"), variant)


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline table: the input fields and eight derived features, with median imputation."""
    shipments = read_table(spark, data_dir, "shipments")
    features_df = FeatureRecipe.fit(shipments, "standard").derive(shipments)
    return features_df.selectExpr(
        "shipment_id", *FIELDS, *features.BASELINE_FEATURES, "delayed"
    )


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the production model's fifteen features for every shipment."""
    shipments = read_table(spark, data_dir, "shipments")
    features_df = FeatureRecipe.fit(shipments, "robust").derive(shipments)
    return features_df.selectExpr("shipment_id", *features.EXTENDED_FEATURES)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive production features for each valid request, imputing missing values with training medians."""
    shipments = read_table(spark, data_dir, "shipments")
    fill_values = medians(
        fit_split(shipments).only(shipments, "train"),
        (features.WEATHER_COL, features.FUEL_COL),
    )
    requests = distinct_requests(read_table(spark, data_dir, "api_requests")).where(
        "status = 'ok'"
    )
    return features.with_extended_features(
        requests, fill_values, include_zero=True
    ).selectExpr("request_id", "weather_used", "fuel_used", *features.EXTENDED_FEATURES)


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split labelled shipments 64/16/20, stratified by class, and write them partitioned by split."""
    shipments = read_table(spark, data_dir, "shipments")
    path = f"{output_dir or new_output_path(spark, 'split')}/split_shipments"
    split_df = write_table(
        fit_split(shipments).assign(ensure_min_partitions(shipments)),
        path,
        partition_by="split",
    )
    return split_df.select("shipment_id", "delayed", "split")


def split_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and class distribution, and balanced class weights for the training set."""
    split = fit_split(read_table(spark, data_dir, "shipments"))
    labelled_count = sum(map(split.rows, SPLITS))
    rows = []
    for name in filter(split.rows, SPLITS):
        size = split.rows(name)
        on_time = split.rows(name, 0)
        delayed = split.rows(name, 1)
        weights = split.class_weights() if name == "train" else None
        weight_values = (
            (*weights, weights[1] / weights[0]) if weights else (None, None, None)
        )
        rows.append(
            (
                name,
                size,
                100 * size / labelled_count,
                on_time,
                delayed,
                delayed / size,
                *weight_values,
            )
        )
    return create_small_table(
        spark,
        rows,
        "split string, shipments bigint, share_pct double, on_time_rows bigint, delayed_rows bigint, "
        "delay_rate double, on_time_weight double, delayed_weight double, positive_weight_ratio double",
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training shipments to five stratified cross-validation folds."""
    labels = read_table(spark, data_dir, "shipments").select("shipment_id", "delayed")
    split = fit_split(labels)
    return split.with_folds(split.only(labels, "train"))


def numeric_scaling_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each numeric feature's imputation and scaling statistics from the training set."""
    study = load_study(spark, data_dir, "robust")
    train_df = study.recipe.derive(study.raw("train"))
    scaling_stats = (
        compute_scaling_stats(train_df, features.EXTENDED_NUMERIC_COLS)
        if study.split.rows("train")
        else {}
    )
    path = f"{output_dir or new_output_path(spark, 'scaling')}/scaling_statistics.json"
    write_json(
        spark, path, {name: stats._asdict() for name, stats in scaling_stats.items()}
    )
    return create_small_table(
        spark,
        ((name, *stats) for name, stats in scaling_stats.items()),
        "column_name string, missing_rows bigint, fill_value double, mean double, standard_scale double, "
        "q25 double, q75 double, robust_scale double",
    )


def standard_encoded_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard scaling and one-hot encoding to the baseline features of every split."""
    return load_study(spark, data_dir, "standard").encode()


def robust_encoded_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust scaling and one-hot encoding to the production features of every split."""
    return load_study(spark, data_dir, "robust").encode()


def encoded_feature_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List both variants' encoded features by index, and write their feature lists and dimensions as JSON."""
    shipments = read_table(spark, data_dir, "shipments")
    train_df = fit_split(shipments).only(shipments, "train")
    layouts = dict(
        zip(
            VARIANTS,
            map_concurrently(
                spark, lambda variant: FeatureRecipe.layout(train_df, variant), VARIANTS
            ),
        )
    )
    path = f"{output_dir or new_output_path(spark, 'features')}/feature_info.json"
    write_json(
        spark,
        path,
        {variant: layout.feature_info() for variant, layout in layouts.items()},
    )
    rows = []
    for variant, layout in layouts.items():
        encoded_features = layout.positions()
        rows += [
            (variant, index, *feature, len(encoded_features))
            for index, feature in enumerate(encoded_features)
        ]
    return create_small_table(
        spark,
        rows,
        "variant string, position int, feature_name string, source_column string, category_value string, "
        "input_width int",
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fewest principal components that explain over 95% of the encoded training set's variance."""
    study = load_study(spark, data_dir, "standard")
    rows = []
    if study.split.rows("train"):
        pca = Components.fit(study.rows("train"))
        n_components = pca.needed_for()
        n_features = len(pca.shares)
        variance_ratios = zip(pca.shares[:n_components], pca.shares.cumsum())
        rows = [
            (
                component,
                *ratios,
                n_features,
                n_components,
                100 * (1 - n_components / n_features),
            )
            for component, ratios in enumerate(variance_ratios, start=1)
        ]
    return create_small_table(
        spark,
        rows,
        "component int, variance_share double, cumulative_share double, input_width int, kept_components int, "
        "reduction_pct double",
    )


def pca_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the training shipments onto their first two principal components."""
    train_df = load_study(spark, data_dir, "standard").rows("train")
    projected_df = Components.fit(train_df).project(train_df, 2)
    return projected_df.selectExpr(
        "shipment_id", "delayed", "features[0] AS pc1", "features[1] AS pc2"
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class training shipment within its class."""
    study = load_study(spark, data_dir, "robust")
    return oversampling.find_minority_neighbours(
        study.rows("train"), *study.train_classes
    )


def smote_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the synthetic SMOTE rows, and write the balanced training set and its class counts."""
    output_dir = output_dir or new_output_path(spark, "oversampling")
    study = load_study(spark, data_dir, "robust")
    balanced_df = write_table(study.balanced, f"{output_dir}/balanced_train")
    write_report(
        oversampling.balance_report(balanced_df),
        f"{output_dir}/class_counts",
        "total_rows",
    )
    return study.synthetic.drop("shipment_id")


def oversampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per class before and after oversampling."""
    return oversampling.balance_report(load_study(spark, data_dir, "robust").balanced)
