"""Tests for evaluation metrics on hand-verified counts and for the error bounds of approximate metrics."""

import json

import numpy as np
import pandas as pd
import pytest

from laytime.operators import curves, ensembles, evaluation
from laytime.plans import evaluation as jobs
from laytime.plans.evaluation_sql import BEST_F1_THRESHOLDS
from laytime.sources.metadata import extract_serving_settings
from tests.support import auc, collect_by_key, make_df, records, run_sql


def make_confusion_cases(spark, tp, fp, fn, tn):
    return spark.range(tp + fp + fn + tn).selectExpr(
        "'model' AS model_name",
        f"IF(id < {tp + fp}, 0.9D, 0.1D) AS probability",
        f"int(id < {tp} OR id >= {tp + fp + tn}) AS delayed",
    )


def f1_at_threshold(cases, threshold):
    predicted_positive = cases.probability >= threshold
    return (
        2
        * cases.delayed[predicted_positive].sum()
        / (predicted_positive.sum() + cases.delayed.sum())
    )


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(0)
    probs = rng.random(3_000)
    delayed = (rng.random(3_000) < probs).astype(int)
    distributions = {
        "spread": probs,
        "crowded": 0.4 + probs / 1e9,
        "tied": probs.round(1),
        "skewed": probs**40,
    }
    model_pdfs = [
        pd.DataFrame({"model_name": name, "probability": scores, "delayed": delayed})
        for name, scores in distributions.items()
    ]
    return pd.concat(
        [
            *model_pdfs,
            pd.DataFrame(
                {"model_name": "never_late", "probability": [0.0, 1.0], "delayed": 0}
            ),
        ]
    )


def test_metrics_and_cost_savings_match_known_confusion_matrix(spark):
    cases_df = make_confusion_cases(spark, tp=1743, fp=1578, fn=171, tn=508)
    (row,) = records(curves.evaluate(cases_df, ["model_name"]))
    metrics = [row[name] for name in ("accuracy", "precision", "recall", "f1")]
    assert metrics == pytest.approx([0.56275, 0.524842, 0.910658, 0.665903], abs=1e-6)
    (savings,) = records(evaluation.cost_savings(cases_df, ["model_name"]))
    assert (savings["savings"], savings["net_savings"]) == (
        1914 * 8060 - 1_710_000,
        1914 * 8060 - 1_710_000 - 1_578_000,
    )


def test_exact_and_approximate_auc(spark, scored):
    cases_df = spark.createDataFrame(scored)
    exact = collect_by_key(curves.evaluate(cases_df, ["model_name"]), "model_name")
    estimated = collect_by_key(
        curves.approximate_auc(cases_df, ["model_name"]), "model_name"
    )
    assert (
        exact.pop("never_late")["auc"] is None
        and estimated["never_late"]["auc"] is None
    )
    for name, row in exact.items():
        model_pdf = scored[scored.model_name == name]
        assert row["auc"] == pytest.approx(
            auc(model_pdf.delayed, model_pdf.probability), abs=1e-12
        )
        assert estimated[name]["auc"] == pytest.approx(row["auc"], abs=0.001)
        assert (estimated[name]["cases"], estimated[name]["delayed_cases"]) == (
            len(model_pdf),
            model_pdf.delayed.sum(),
        )


def test_approximate_f1_threshold_is_near_optimal(spark, scored):
    estimated = collect_by_key(
        curves.approximate_best_f1(spark.createDataFrame(scored), ["model_name"]),
        "model_name",
    )
    for name, model_pdf in scored.groupby("model_name"):
        cumulative = (
            model_pdf.groupby("probability").delayed.agg(["sum", "size"])[::-1].cumsum()
        )
        assert estimated[name]["f1"] == pytest.approx(
            f1_at_threshold(model_pdf, estimated[name]["threshold"])
        )
        assert (
            estimated[name]["f1"]
            >= (
                2 * cumulative["sum"] / (cumulative["size"] + model_pdf.delayed.sum())
            ).max()
            - 0.002
        )


def test_approximate_jobs_match_exact_jobs_within_tolerance(spark, medium_dir):
    thresholds = collect_by_key(
        jobs.best_f1_threshold_approx(spark, medium_dir), "model_name"
    )
    for exact in run_sql(medium_dir, BEST_F1_THRESHOLDS).to_pylist():
        assert thresholds[exact["model_name"]]["cases"] == exact["cases"]
        assert (
            exact["f1"] - 0.002 <= thresholds[exact["model_name"]]["f1"] <= exact["f1"]
        )
    auc_by_model = collect_by_key(
        jobs.roc_auc_approx(spark, medium_dir).where("holdout = 'test'"), "model_name"
    )
    for exact in records(jobs.model_test_metrics(spark, medium_dir)):
        assert auc_by_model[exact["model_name"]]["auc"] == pytest.approx(
            exact["auc"], abs=0.001
        )


def test_serving_can_read_published_metadata(spark, small_dir, medium_dir, tmp_path):
    jobs.publish_best_model(spark, medium_dir, str(tmp_path))
    (best,) = records(jobs.publish_best_model(spark, small_dir, str(tmp_path)))
    metadata_json = (tmp_path / "metadata.json").read_text()
    (settings,) = records(
        extract_serving_settings(
            make_df(
                spark,
                "model_registry",
                [{"model_name": "new", "metadata": metadata_json}],
            )
        )
    )
    assert (settings["display_name"], settings["threshold"]) == (
        best["model_name"],
        best["threshold"],
    )
    assert (settings["test_recall"], settings["models_compared"]) == (best["recall"], 4)
    assert (
        json.loads(metadata_json)["data_info"]["test_samples"]
        == best["tp"] + best["fp"] + best["fn"] + best["tn"]
    )


def test_ensemble_matches_weights_by_name_and_predicts_on_time_for_tied_vote(spark):
    aligned_df = spark.createDataFrame(
        [(1, 0.9, 0.8, 0.4, 0.3)],
        "shipment_id bigint, a double, b double, c double, d double",
    )
    decisions = collect_by_key(
        ensembles.ensemble_decisions(
            aligned_df, {"d": 3.0, "c": 1.0, "b": 0.0, "a": 0.0}
        ),
        "strategy",
    )
    assert {
        name: (row["probability"], row["prediction"]) for name, row in decisions.items()
    } == {
        "simple_average": (pytest.approx(0.6), "DELAYED"),
        "weighted_average": (pytest.approx(0.325), "ON TIME"),
        "majority_vote": (pytest.approx(0.6), "ON TIME"),
    }


def test_tied_candidates_rank_trees_then_ensembles_then_networks(spark):
    families = ensembles.get_candidate_families({"net": "DL", "trees": "ML"})
    metrics_df = spark.createDataFrame(
        [(name, 0.5) for name in sorted(families)], "candidate string, f1 double"
    )
    ranked = records(ensembles.rank_candidates(metrics_df, families).orderBy("rank"))
    assert [row["candidate"] for row in ranked] == [
        "trees",
        *ensembles.STRATEGIES,
        "net",
    ]
    assert [row["selected"] for row in ranked] == [True, False, False, False, False]
