"""Predict toxicity categories with a chain of linear classifiers (Read et al., 2011).

Each classifier is a sparse logistic regression on word presence and the probabilities predicted by upstream
classifiers. It is trained on their out-of-fold probabilities, so that it does not overestimate their
accuracy on unseen text. Words are hashed on the executors, the chain is trained on a bounded sample,
and scoring is a single pass over the corpus without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from laytime.llm.attention import sigmoid
from laytime.llm.frames import with_struct_fields
from laytime.llm.sampling import SampleLimits, collect_sample, sample_labelled_documents
from laytime.llm.text import Ragged, distinct, apply_text_udf, to_struct_array, tokenize

_PREFILTER_SLOTS = 1 << 16


@dataclass(frozen=True)
class CategoryModel:
    """One category's logistic regression: weights for sorted word hashes and upstream categories, plus a bias."""

    terms: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(self, texts: Ragged, upstream_probs: np.ndarray) -> np.ndarray:
        """Predict from each text's distinct word hashes and one ``upstream_probs`` column per upstream classifier."""
        matched = _only(texts, self.terms)
        weights = self.term_weights[np.searchsorted(self.terms, matched.values)]
        return sigmoid(
            self.bias
            + np.bincount(matched.owners(), weights, len(texts))
            + upstream_probs @ self.earlier_weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """One trained classifier per category, in chain order."""

    links: dict[str, CategoryModel]

    def judgement(self, text: Column | str = "text") -> Column:
        """Return a struct column with the fields documented in ``score``."""
        return apply_text_udf(
            self._judge,
            ", ".join(f"`{category}_score` double" for category in self.links),
            text,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``<category>_score`` probability column for each category.

        A text that is null or has no words is scored like one with no in-vocabulary words. Long
        texts are not truncated. Every row is scored, including duplicates.
        """
        return with_struct_fields(
            documents,
            self.judgement(),
            [f"{category}_score" for category in self.links],
        )

    def _judge(self, code_points: Ragged) -> pa.StructArray:
        vocabulary = np.sort(
            np.concatenate([model.terms for model in self.links.values()])
        )
        texts = distinct(_only(tokenize(code_points).hashes, vocabulary))
        scores = np.zeros((len(texts), 0))
        for model in self.links.values():
            scores = np.column_stack([scores, model.probabilities(texts, scores)])
        return to_struct_array(
            **{
                f"{category}_score": scores[:, i]
                for i, category in enumerate(self.links)
            }
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Training configuration for a ``ToxicityModel``. ``sample`` limits the size of the labelled training set.

    Each classifier selects up to ``terms`` words overrepresented in its category, with a log-likelihood ratio of at
    least ``min_evidence``. Regularization shrinks their weights towards 0. At ``sure_evidence`` or above, it shrinks
    them towards a shared multiple of the log odds ratio instead, so such a word contributes even if never seen alone.
    """

    categories: Sequence[str]
    sample: SampleLimits = SampleLimits(documents=16_000, text_bytes=48 << 20)
    folds: int = 3
    terms: int = 2_000
    min_evidence: float = 7.0
    sure_evidence: float = 50.0
    l1: float = 0.05
    l2: float = 0.02
    sweeps: int = 20

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on ``labels``, which has ``doc_id`` and one 0/1 column per category.

        Rows with a null or any other value in any category are dropped. If no rows remain, every score is 0.5.
        """
        label_array = array(
            *(col(f"`{category}`").cast("int") for category in self.categories)
        )
        valid_labels = labels.select("doc_id", label_array.alias("marks")).where(
            "forall(marks, mark -> mark IN (0, 1))"
        )
        terms = apply_text_udf(
            lambda code_points: distinct(tokenize(code_points).hashes).to_arrow(),
            "array<bigint>",
        )
        targets, texts = collect_sample(
            sample_labelled_documents(documents, valid_labels, self.sample),
            "marks",
            terms,
        )
        models, _ = self.fit_links(
            texts, targets.values.reshape(-1, len(self.categories))
        )
        return ToxicityModel(dict(zip(self.categories, models, strict=True)))

    def fit_links(
        self, texts: Ragged, targets: np.ndarray
    ) -> tuple[list[CategoryModel], np.ndarray]:
        """Fit the chain and return its classifiers, with the out-of-fold probabilities of all but the last."""
        vocabulary, postings = _build_inverted_index(texts)
        fold_ids = np.arange(len(texts)) % self.folds
        models = []
        upstream_probs = np.zeros((len(texts), 0))
        for target in targets.T:
            models.append(
                self._fit_link(
                    vocabulary,
                    postings,
                    upstream_probs,
                    target,
                    np.ones(len(texts), bool),
                )[0]
            )
            if len(models) < len(self.categories):
                oof_probs = np.zeros(len(texts))
                for holdout in (fold_ids == fold for fold in range(self.folds)):
                    oof_probs[holdout] = self._fit_link(
                        vocabulary, postings, upstream_probs, target, ~holdout
                    )[1][holdout]
                upstream_probs = np.column_stack([upstream_probs, oof_probs])
        return models, upstream_probs

    def _fit_link(
        self,
        vocabulary: np.ndarray,
        postings: Ragged,
        upstream_probs: np.ndarray,
        target: np.ndarray,
        is_train: np.ndarray,
    ) -> tuple[CategoryModel, np.ndarray]:
        """Fit a classifier to the ``is_train`` rows by coordinate descent; also return probabilities for all rows."""
        selected, log_odds = self._telling_terms(
            postings, is_train & (target == 1), is_train
        )
        selected_postings = postings.take(selected)
        all_rows = np.arange(len(target))
        log_odds_sum = np.bincount(
            selected_postings.values, log_odds[selected_postings.owners()], len(target)
        )
        columns = [
            (all_rows, column)
            for column in (np.ones(len(target)), *upstream_probs.T, log_odds_sum)
        ]
        columns += [
            (selected_postings[term], np.ones(size))
            for term, size in enumerate(selected_postings.sizes)
        ]
        weights = np.zeros(len(columns))
        margins = np.zeros(len(target))
        for _ in range(self.sweeps):
            for i, (rows, values) in enumerate(columns):
                probs = sigmoid(margins[rows])
                train_values = values * is_train[rows]
                curvature = (train_values * values) @ (probs * (1 - probs)) + self.l2
                new_weight = (
                    weights[i]
                    - (train_values @ (probs - target[rows]) + self.l2 * weights[i])
                    / curvature
                )
                new_weight -= min(
                    self.l1 / curvature, max(-self.l1 / curvature, new_weight)
                )
                # Clip the Newton step, which overshoots when probabilities are near 0 or 1.
                step = min(1.0, max(-1.0, new_weight - weights[i]))
                weights[i] += step
                margins[rows] += step * values
        (bias,), upstream_weights, (log_odds_scale,), residual_weights = np.split(
            weights, np.cumsum([1, upstream_probs.shape[1], 1])
        )
        term_weights = log_odds_scale * log_odds + residual_weights
        nonzero = term_weights != 0
        return CategoryModel(
            vocabulary[selected][nonzero],
            term_weights[nonzero],
            upstream_weights,
            float(bias),
        ), sigmoid(margins)

    def _telling_terms(
        self, postings: Ragged, is_positive: np.ndarray, is_train: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted indices of positively associated terms and their log odds ratios (0 below ``sure_evidence``)."""
        starts = postings.offsets[:-1]
        base_rate = is_positive.sum() / max(1, is_train.sum())
        positives, doc_freq = (
            np.add.reduceat(mask[postings.values], starts, dtype=int)
            for mask in (is_positive, is_train)
        )
        candidates = np.flatnonzero(positives > doc_freq * base_rate)
        positives, negatives, doc_freq = (
            positives[candidates],
            doc_freq[candidates] - positives[candidates],
            doc_freq[candidates],
        )
        llr = positives * np.log(
            positives / (doc_freq * base_rate)
        ) + negatives * np.log(np.maximum(negatives, 1) / (doc_freq * (1 - base_rate)))
        top_k = np.argsort(-llr, kind="stable")[: self.terms]
        top_k = np.sort(top_k[llr[top_k] >= self.min_evidence])
        log_odds = np.log(
            (positives[top_k] + base_rate)
            * (1 - base_rate)
            / ((negatives[top_k] + 1 - base_rate) * base_rate)
        )
        return candidates[top_k], log_odds * (llr[top_k] >= self.sure_evidence)


def _build_inverted_index(texts: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the sorted vocabulary of words that occur in at least two texts, and each word's posting list."""
    order = np.argsort(texts.values, kind="stable")
    vocabulary, counts = np.unique(texts.values, return_counts=True)
    is_shared = counts > 1
    text_ids = texts.owners(np.int32)[order][np.repeat(is_shared, counts)]
    return vocabulary[is_shared], Ragged.of_sizes(text_ids, counts[is_shared])


def _only(texts: Ragged, vocabulary: np.ndarray) -> Ragged:
    """Keep only words in the sorted ``vocabulary``. A prefilter on the low hash bits avoids most lookups."""
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[vocabulary & (_PREFILTER_SLOTS - 1)] = True
    candidates = texts.where(prefilter[texts.values & (_PREFILTER_SLOTS - 1)])
    return candidates.where(np.isin(candidates.values, vocabulary))
