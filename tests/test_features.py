"""Tests for feature engineering, risk rules, decisions and encoding on hand-verified rows."""

import json
import math
from itertools import compress

import pytest

from laytime.functions import decisions, features
from laytime.functions.numbers import alias_exprs
from laytime.models.study import Study
from laytime.operators.encoding import FeatureRecipe, Preprocessor
from laytime.operators.risk import with_rule_scores
from tests.support import make_df, records, make_shipment

MEDIANS = {features.WEATHER_COL: 8.0, features.FUEL_COL: 80.0}


def derive_features(spark, rows, **options):
    shipments_df = make_df(
        spark,
        "shipments",
        [make_shipment(i, **overrides) for i, overrides in enumerate(rows)],
    )
    return records(features.with_extended_features(shipments_df, MEDIANS, **options))


def test_extended_features_for_high_risk_shipment(spark):
    high_risk_shipment = {
        "vessel_age_years": 24,
        "weather_risk_score": 8.5,
        "sea_state": "Very Rough",
        "departure_day": "Friday",
        "departure_hour": 22,
        "days_since_maintenance": 315,
        "cargo_utilization_pct": 92.5,
    }
    (row,) = derive_features(spark, [high_risk_shipment])
    expected = [
        80.0,
        10.0,
        7.0,
        34.0,
        204.0,
        17.5,
        462.5,
        1,
        1,
        1,
        "Old",
        "High",
        0,
        1,
        1,
    ]
    assert [row[name] for name in features.EXTENDED_FEATURES] == expected


@pytest.mark.parametrize("include_zero, lowest", [(False, None), (True, "New")])
def test_age_categories_include_upper_bound(spark, include_zero, lowest):
    rows = derive_features(
        spark,
        [{"vessel_age_years": age} for age in (-1, 0, 10, 11, 20, 21, 30, 31, None)],
        include_zero=include_zero,
    )
    assert [row["age_category"] for row in rows] == [
        None,
        lowest,
        "New",
        "Medium",
        "Medium",
        "Old",
        "Old",
        None,
        None,
    ]


def test_high_risk_departure_flags_friday_and_saturday_evenings(spark):
    departures = [
        ("Friday", 18),
        ("Saturday", 23),
        ("Friday", 17),
        ("Sunday", 20),
        (None, 20),
    ]
    rows = derive_features(
        spark,
        [{"departure_day": day, "departure_hour": hour} for day, hour in departures],
    )
    assert [row["high_risk_departure"] for row in rows] == [1, 1, 0, 0, 0]


def test_missing_values_are_imputed_without_flagging_extreme_conditions(spark):
    incomplete_row = {
        "weather_risk_score": math.nan,
        "fuel_consumption_tons_day": None,
        "vessel_age_years": 20,
    }
    imputed, rough_sea, zero_fuel = derive_features(
        spark,
        [
            incomplete_row,
            incomplete_row | {"sea_state": "Rough"},
            {"fuel_consumption_tons_day": 0.0},
        ],
    )
    assert (
        imputed["weather_sea_risk"],
        imputed["vessel_efficiency"],
        imputed["extreme_conditions"],
    ) == (8.0, 50.0, 0)
    assert rough_sea["extreme_conditions"] == 1
    assert zero_fuel["vessel_efficiency"] is None


def test_rule_scores_are_additive_and_capped(spark):
    high_risk = {
        "vessel_age_years": 25,
        "weather_risk_score": 8.5,
        "sea_state": "Rough",
        "origin_port_congestion": 8.0,
    }
    critical_risk = high_risk | {
        "dest_port_congestion": 7.5,
        "customs_complexity_score": 8.0,
        "days_since_maintenance": 320,
    }
    rows = [
        make_shipment(1),
        make_shipment(2, **high_risk),
        make_shipment(3, **critical_risk),
        make_shipment(4, weather_risk_score=math.inf),
    ]
    scored = records(with_rule_scores(make_df(spark, "shipments", rows)))
    assert [
        (row["baseline_pct"], row["extended_pct"], row["risk_level"]) for row in scored
    ] == [
        (5, 5, "LOW"),
        (50, 67, "HIGH"),
        (75, 90, "CRITICAL"),
        (5, 5, "LOW"),
    ]


def test_risk_levels_and_thresholds_include_lower_bound(spark):
    scores_df = spark.createDataFrame(
        [(p, 0.5) for p in (0.29, 0.3, 0.5, 0.7, None)],
        "probability double, threshold double",
    )
    rows = records(scores_df.selectExpr(*alias_exprs(decisions.decision_exprs())))
    assert [row["risk_level"] for row in rows] == [
        "LOW",
        "MEDIUM",
        "HIGH",
        "CRITICAL",
        None,
    ]
    assert [row["prediction"] for row in rows] == [
        "ON TIME",
        "ON TIME",
        "DELAYED",
        "DELAYED",
        None,
    ]
    assert set(rows[-1].values()) == {None}


@pytest.mark.parametrize("variant", ["standard", "robust"])
def test_arbitrary_category_strings_round_trip_through_json(spark, variant):
    ports = ["", "${env:HOME}", "a\\b", "it's", "line\nbreak", "Zürich", "😀", None]
    train_df = make_df(
        spark,
        "shipments",
        [make_shipment(i, origin_port=port) for i, port in enumerate(ports)],
    )
    fitted = FeatureRecipe.fit(train_df, variant).fit_preprocessor(train_df)
    loaded = Preprocessor.from_document(json.loads(json.dumps(fitted.to_document())))
    rows = records(
        loaded.encode(
            train_df.union(
                make_df(spark, "shipments", [make_shipment(9, origin_port="Unseen")])
            )
        )
    )
    active_positions = [
        compress(loaded.encoder.positions(), row["features"]) for row in rows
    ]
    active_categories = [
        [pos.category_value for pos in positions if pos.source_column == "origin_port"]
        for positions in active_positions
    ]
    assert active_categories == [[port] for port in ports[:-1]] + [["missing"], []]


def test_study_can_exclude_columns_and_use_training_medians(spark):
    labelled = [make_shipment(i) for i in range(5)]
    unlabelled = [
        make_shipment(i, delayed=None, weather_risk_score=9.0) for i in range(5, 15)
    ]
    shipments_df = make_df(spark, "shipments", labelled + unlabelled)
    study = Study.of(
        shipments_df,
        "robust",
        left_out=("vessel_age_years", "season"),
        train_medians=True,
    )
    source_cols = {
        position.source_column for position in study.preprocessor.encoder.positions()
    }
    assert "age_category" in source_cols and not source_cols & {
        "vessel_age_years",
        "season",
    }
    assert [
        s.recipe.medians[features.WEATHER_COL]
        for s in (study, Study.of(shipments_df, "robust"))
    ] == [2.0, 9.0]


def test_encodes_high_cardinality_categories(spark):
    train_df = make_df(
        spark,
        "shipments",
        [make_shipment(i, origin_port=f"port {i}") for i in range(20_000)],
    )
    fitted = FeatureRecipe.fit(train_df, "standard").fit_preprocessor(train_df)
    sample_df = train_df.where("shipment_id % 9999 = 0")
    positions = fitted.encoder.positions()
    assert len(fitted.encoder.levels["origin_port"]) == 20_000
    assert records(fitted.encode_stored(sample_df, "shipment_id")) == records(
        fitted.encode(sample_df, "shipment_id")
    )
    for row in records(fitted.encode(sample_df, "shipment_id")):
        active_categories = [
            pos.category_value
            for pos in compress(positions, row["features"])
            if pos.source_column == "origin_port"
        ]
        assert active_categories == [f"port {row['shipment_id']}"]
