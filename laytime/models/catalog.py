"""Named model configurations for the baseline and recall-tuned studies."""

from laytime.models.base import Learner
from laytime.models.boosting import Boosting
from laytime.models.forest import Forest
from laytime.models.gini import UNLIMITED_DEPTH
from laytime.models.layers import Layer
from laytime.models.linear import Logistic, SupportVectorClassifier
from laytime.models.network import Network
from laytime.models.voting import KNeighboursClassifier

PRODUCTION_MODEL = "weighted_boosting"

BASELINES: dict[str, Learner] = {
    "logistic_regression": Logistic(),
    "decision_tree": Forest(trees=1, subset="all", bootstrap=False),
    "random_forest": Forest(trees=100),
    "gradient_boosting": Boosting(trees=100, max_depth=3, learning_rate=0.1),
    "support_vector": SupportVectorClassifier(),
    "nearest_neighbour": KNeighboursClassifier(),
}

BASELINE_NETWORKS = {
    "dense_network": Network(
        (Layer(128, dropout=0.3), Layer(64, dropout=0.2), Layer(32))
    ),
    "batch_norm_network": Network(
        (
            Layer(256, dropout=0.4, normalize="after", penalty=0.001),
            Layer(128, dropout=0.3, normalize="after", penalty=0.001),
            Layer(64, dropout=0.2, normalize="after"),
            Layer(32),
        )
    ),
    "residual_network": Network(
        (
            Layer(128, dropout=0.3, normalize="after"),
            Layer(128, dropout=0.3, normalize="after", residual=True),
            Layer(64, dropout=0.2, normalize="after"),
            Layer(32),
        )
    ),
}

PCA_MODELS: dict[str, Learner] = {
    "pca_forest": Forest(trees=200),
    "pca_network": Network(
        (Layer(128, dropout=0.3, normalize="after"), Layer(64, dropout=0.2), Layer(32)),
        max_epochs=50,
        rate_patience=None,
    ),
}

# Hyperparameter grids. Grid search breaks ties by the smallest value, comparing parameters in the order listed.
FOREST_GRID = {
    "trees": (100, 200, 300),
    "max_depth": (10, 20, 30),
    "min_split": (2, 5),
    "min_leaf": (1, 2),
}
WIDE_FOREST_GRID = {
    "trees": (100, 200, 300),
    "max_depth": (10, 20, 30, UNLIMITED_DEPTH),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2, 4),
    "subset": ("sqrt", "log2"),
}
BOOSTING_GRID = {
    "trees": (100, 200, 300),
    "learning_rate": (0.01, 0.05, 0.1),
    "max_depth": (3, 5, 7),
    "min_split": (2, 5),
    "min_leaf": (1, 2),
    "subsample": (0.8, 1.0),
}


def recall_models(class_weights: tuple[float, float]) -> dict[str, Learner]:
    """Return the tree models for oversampled data, given the class weights computed before oversampling."""
    on_time_weight, delayed_weight = class_weights
    return {
        "balanced_forest": Forest(trees=300, max_depth=15, min_split=10, min_leaf=4),
        PRODUCTION_MODEL: production_boosting((1.0, delayed_weight / on_time_weight)),
        "deep_boosting": Boosting(
            trees=200, max_depth=7, learning_rate=0.05, leaf_penalty=1.0
        ),
        "plain_boosting": Boosting(trees=200, max_depth=5, learning_rate=0.05),
        "extra_trees": Forest(
            trees=300, min_split=5, bootstrap=False, random_cuts=True
        ),
    }


def production_boosting(class_weights: tuple[float, float]) -> Boosting:
    """Return the production gradient boosting configuration with the given class weights."""
    return Boosting(
        trees=200,
        max_depth=6,
        learning_rate=0.05,
        leaf_penalty=1.0,
        class_weights=class_weights,
    )


def recall_networks(class_weights: tuple[float, float]) -> dict[str, Network]:
    """Return strongly regularized networks for oversampled data, with early stopping on validation recall."""

    def build_network(*layers: Layer) -> Network:
        return Network(
            layers,
            monitor="recall",
            patience=20,
            rate_patience=7,
            min_rate=1e-6,
            class_weights=class_weights,
        )

    return {
        "small_network": build_network(
            Layer(64, dropout=0.4, penalty=0.01), Layer(32, dropout=0.3, penalty=0.01)
        ),
        "normalized_network": build_network(
            Layer(128, dropout=0.4, normalize="before", penalty=0.01),
            Layer(64, dropout=0.3, normalize="before", penalty=0.01),
        ),
    }
