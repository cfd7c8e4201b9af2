"""URL filtering with allow/block rules, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Classification
takes a single pass over the table, runs inside the JVM and needs no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from laytime.llm.frames import unique_column_name
from laytime.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first '://' up to '/', '?' or '#', and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no '://'.
    """
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to '?' or '#'. Returns an empty string if the URL is null or has no '://'."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


@dataclass(frozen=True)
class UrlClassifier:
    """URL classifier hyperparameters. Training uses at most ``max_examples`` distinct (host, path) pairs per class."""

    gram_sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16
    max_examples: int = 10_000
    l2: float = 1e-4
    iterations: int = 30

    def fit(self, labelled_df: DataFrame) -> "UrlModel":
        """Train on ``url`` and the ``blocked`` label (0 or 1). Rows with any other label are ignored.

        If either class is missing, the model returns a constant score: 1 if all examples are blocked,
        otherwise 0.
        """
        label = col("blocked").cast("double").alias("label")
        distinct_df = labelled_df.select(
            extract_host("url").alias("host"), extract_path("url").alias("path"), label
        ).distinct()
        hash_ordered_df = distinct_df.orderBy(xxhash64("host", "path"))
        allowed_df, blocked_df = (
            hash_ordered_df.where(col("label") == value).limit(self.max_examples)
            for value in (0, 1)
        )
        train_df = materialize(
            self.with_features(allowed_df.union(blocked_df), "features").select(
                "features", "label"
            )
        )
        classes = {row.label for row in train_df.select("label").distinct().collect()}
        if len(classes) < 2:
            return UrlModel(self, max(classes, default=0.0))
        regression = LogisticRegression(
            regParam=self.l2, maxIter=self.iterations, standardization=False
        )
        return UrlModel(self, regression.fit(train_df))

    def with_features(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a binary feature vector of character n-grams, hashed separately for ``host`` and ``path``."""

        def hash_ngrams(col_name: str, size: int) -> Column:
            padded = concat(lit("^"), col(col_name), lit("$"))
            ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
            return transform(ngrams, lambda ngram: F.hash(lit(col_name), ngram))

        terms_col = unique_column_name(df, "terms")
        all_ngrams = concat(
            *(
                hash_ngrams(col_name, size)
                for col_name in ("host", "path")
                for size in self.gram_sizes
            )
        )
        hashing_tf = HashingTF(
            inputCol=terms_col,
            outputCol=output_col,
            numFeatures=self.buckets,
            binary=True,
        )
        return hashing_tf.transform(df.withColumn(terms_col, all_ngrams)).drop(
            terms_col
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant score if the training data had fewer than two classes."""

    settings: UrlClassifier
    regression: LogisticRegressionModel | float

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each row by its ``url``, adding ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``.

        The longest matching rule takes precedence, with ties going to the first. If no rule matches, ``rule``
        is null and the URL is blocked when its score is at least ``threshold``. A null, empty or schemeless URL
        is classified with an empty host and path. Long URLs are not truncated, and duplicate rows are preserved.
        """
        scored_df = self._score(
            pages.withColumns(
                {"host": extract_host("url"), "path": extract_path("url")}
            )
        )
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        rule_matches = [
            (rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules
        ]
        model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
        return scored_df.withColumns(
            {
                "rule": coalesce(
                    *(when(matches, rule.name) for rule, matches in rule_matches),
                    lit(None).cast("string"),
                ),
                "verdict": coalesce(
                    *(when(matches, rule.verdict) for rule, matches in rule_matches),
                    model_verdict,
                ),
            }
        )

    def _score(self, df: DataFrame) -> DataFrame:
        if isinstance(self.regression, float):
            return df.withColumn("block_score", lit(self.regression))
        features_col = unique_column_name(df, "features")
        probability_col = unique_column_name(df, "chances")
        regression = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        regression = regression.setRawPredictionCol("").setPredictionCol("")
        scored_df = regression.transform(self.settings.with_features(df, features_col))
        return scored_df.withColumn(
            "block_score", vector_to_array(col(probability_col))[1]
        ).drop(features_col, probability_col)
