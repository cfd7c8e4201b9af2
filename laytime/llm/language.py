"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents. The weights are trained on a
bounded sample by FTRL-Proximal (McMahan et al., 2013) with L1 and L2 penalties, and a temperature is
fitted on a held-out split of that sample. Prediction is a single pass without a shuffle.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from laytime.llm.frames import (
    limit_arrow_batches,
    unique_column_name,
    with_struct_fields,
)
from laytime.llm.sampling import SampleLimits, collect_sample, sample_labelled_documents
from laytime.llm.text import (
    MAX_SLICE_ROWS,
    SPACE,
    Ragged,
    iter_code_point_slices,
    apply_text_udf,
    to_struct_array,
    map_code_points,
)
from laytime.session import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_ORDER = 3
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"
_COMBINING_MARK_FLAG = 1 << 24
_KEY_TYPE = np.min_scalar_type(MAX_SLICE_ROWS * BUCKETS).type
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the non-zero bucket weights after L1 regularisation, and the parameters for inference."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def judgement(self, text: Column | str = "text") -> Column:
        """Return a struct column with the fields described in ``predict``."""
        return apply_text_udf(self._judge, "lang_pred string, score double", text)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred``, and its calibrated probability as ``score``.

        A text that is null or has no letters gets 'und' with score 0, as does every text if the model has no
        languages. Ties resolve to the first language by name. Long texts are not truncated, and every row,
        including duplicates, gets a prediction.
        """
        return with_struct_fields(documents, self.judgement(), ["lang_pred", "score"])

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.5,
        languages: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Filter to documents in one of ``languages`` (default: all learned) that score at least ``min_score``.

        A model with no languages has no basis for rejecting a text, so by default it keeps all that contain a letter.
        """
        if not self.languages and languages is None:
            return documents.where(col("text").rlike(_LETTER))
        prediction_col = unique_column_name(documents, "judgement")
        is_target_language = col(prediction_col)["lang_pred"].isin(
            list(self.languages if languages is None else languages)
        )
        predictions = documents.withColumn(prediction_col, self.judgement())
        return predictions.where(
            is_target_language & (col(prediction_col)["score"] >= min_score)
        ).drop(prediction_col)

    def _judge(self, code_points: Ragged) -> pa.StructArray:
        letters = _normalize_letters(code_points)
        predictions = np.full(len(letters), UNDETERMINED, object)
        scores = np.zeros(len(letters))
        if self.languages:
            buckets, values = _tf_idf(letters, self.idf)
            margins = _compute_margins(
                Ragged(self.weight_rows[buckets.values], buckets.offsets),
                values,
                self.weights,
            )
            probabilities = _softmax(margins / self.temperature)
            is_letter = (letters.values != SPACE) & (
                letters.values < _COMBINING_MARK_FLAG
            )
            has_letters = np.logical_or.reduceat(is_letter, letters.offsets[:-1])
            predictions[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = probabilities.max(axis=1)[has_letters]
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """Training hyperparameters. ``sample`` limits the documents used to train the weights."""

    sample: SampleLimits = SampleLimits(documents=8_000, text_bytes=24 << 20)
    updates: int = 6_000
    rate: float = 0.5
    smoothing: float = 0.01
    l1: float = 0.01
    l2: float = 0.001

    def fit(self, documents: DataFrame) -> LanguageModel:
        """Train on the documents whose ``lang`` and ``text`` are not null.

        The sample is balanced across languages, up to the documents available for each. More than
        ``MAX_LANGUAGES`` languages raises an error.
        """
        labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select(
            "doc_id", "text", "lang"
        )
        labels = documents.select("doc_id", "lang").dropna()
        language_counts = collect_at_most(
            labels.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        class_size = coalesce(
            *(when(col("lang") == lang, size) for lang, size in language_counts), lit(0)
        )
        idf = inverse_document_frequencies(labelled)

        def extract_features(code_points: Ragged) -> pa.StructArray:
            buckets, values = _tf_idf(_normalize_letters(code_points), idf)
            return to_struct_array(
                buckets=buckets.to_arrow(),
                values=Ragged(values, buckets.offsets).to_arrow(),
            )

        sample = sample_labelled_documents(
            documents, labels, self.sample, class_size
        ).where(col("text").rlike(_LETTER))
        features = apply_text_udf(
            extract_features, "buckets array<int>, values array<float>"
        )
        with_features = with_struct_fields(sample, features, ["buckets", "values"])
        sample_labels, buckets, values = collect_sample(
            with_features, "lang", "buckets", "values"
        )
        languages, classes = np.unique(sample_labels, return_inverse=True)

        seen = np.zeros(BUCKETS, bool)
        seen[buckets.values] = True
        feature_indices = Ragged(
            (np.cumsum(seen, dtype=np.int32) - 1)[buckets.values], buckets.offsets
        )
        train_indices, calibration_indices = _stratified_split(classes)
        weights = self._follow_regularised_leader(
            feature_indices,
            values,
            classes,
            train_indices,
            (seen.sum(), len(languages)),
        )
        margins = _compute_margins(
            feature_indices.take(calibration_indices),
            values.take(calibration_indices).values,
            weights,
        )

        # Row 0 is all zeros and is shared by every bucket without a weight.
        is_nonzero = weights.any(axis=1)
        weight_rows = np.zeros(BUCKETS, np.int32)
        weight_rows[np.flatnonzero(seen)[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
        sparse_weights = np.vstack(
            [np.zeros((1, len(languages)), np.float32), weights[is_nonzero]]
        )
        return LanguageModel(
            tuple(languages),
            idf,
            weight_rows,
            sparse_weights,
            fit_temperature(margins, classes[calibration_indices]),
        )

    def _follow_regularised_leader(
        self,
        feature_indices: Ragged,
        values: Ragged,
        classes: np.ndarray,
        train_indices: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Run FTRL-Proximal with one update per example, for enough full epochs to reach at least ``updates``."""
        linear_accum = np.zeros(shape, np.float32)
        squared_accum = np.zeros(shape, np.float32)

        def solve_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
            return (np.clip(linear, -self.l1, self.l1) - linear) / (
                (self.smoothing + grad_norm) / self.rate + self.l2
            )

        for example in np.tile(
            train_indices, math.ceil(self.updates / max(1, len(train_indices)))
        ):
            indices = feature_indices[example]
            features = values[example]
            linear, squared = linear_accum.take(indices, axis=0), squared_accum.take(
                indices, axis=0
            )
            grad_norm = np.sqrt(squared)
            weights = solve_weights(linear, grad_norm)
            errors = _softmax(features @ weights)
            errors[classes[example]] -= 1
            gradient = np.outer(features, errors)
            squared += gradient**2
            linear_accum[indices], squared_accum[indices] = (
                linear
                + gradient
                - (np.sqrt(squared) - grad_norm) / self.rate * weights,
                squared,
            )
        return solve_weights(linear_accum, np.sqrt(squared_accum))


def inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Compute ``1 + ln((1 + document count) / (1 + document frequency))`` per bucket over all of ``documents``.

    Each task emits one count per bucket. The slot after the last bucket holds the document count.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            counts[BUCKETS] += batch.num_rows
            for code_points in iter_code_point_slices(batch["text"]):
                np.add.at(
                    counts, _ngram_counts(_normalize_letters(code_points))[0].values, 1
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": counts[nonzero_buckets]}
        )

    limit_arrow_batches(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_document_frequencies, "bucket bigint, documents bigint"
    )
    table = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(BUCKETS + 1)
    counts[table["bucket"].to_numpy()] = table["documents"].to_numpy()
    return (1 + np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS]))).astype(
        np.float32
    )


def fit_temperature(margins: np.ndarray, classes: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss, or 1 given no examples or fewer than two classes.

    Label smoothing adds one pseudo-error; otherwise a perfectly classified set would drive the temperature to zero.
    """
    num_examples, num_classes = margins.shape
    if num_examples == 0 or num_classes < 2:
        return 1.0
    targets = np.full(margins.shape, 1 / (num_examples + 2) / (num_classes - 1))
    targets[np.arange(num_examples), classes] = 1 - 1 / (num_examples + 2)
    low, high = 1e-2, 1e2
    for _ in range(40):
        middle = math.sqrt(low * high)
        is_overconfident = ((_softmax(margins / middle) - targets) * margins).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def _stratified_split(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration indices, holding out every fifth example of each class for calibration."""
    held_out = np.zeros(len(classes), bool)
    for label in np.unique(classes):
        held_out[
            np.flatnonzero(classes == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return np.flatnonzero(~held_out), np.flatnonzero(held_out)


def _normalize_letters(code_points: Ragged) -> Ragged:
    """Lowercase letters, flag combining marks, and replace all other characters with spaces."""

    def normalize_character(character: str) -> int:
        category = unicodedata.category(character)[0]
        return (
            ord(character.lower()[0])
            if category == "L"
            else ord(character) + _COMBINING_MARK_FLAG if category == "M" else SPACE
        )

    return Ragged(
        map_code_points(code_points.values, normalize_character), code_points.offsets
    )


def _ngram_counts(letters: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's buckets of hashed 1- to ``MAX_ORDER``-grams and their counts. Every text has at least one."""
    text_keys = letters.owners(_KEY_TYPE) << BUCKET_BITS
    hashes = np.zeros(len(text_keys) + 1, np.uint32)
    keys = []
    for shift in range(MAX_ORDER):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + letters.values[shift:]
        ) * _HASH_MULTIPLIER
        within_text = text_keys[: len(hashes)] == text_keys[shift:]
        keys.append((text_keys[shift:] | hashes >> (32 - BUCKET_BITS))[within_text])
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    )
    unique_keys = sorted_keys[run_starts]
    offsets = np.searchsorted(
        unique_keys >> BUCKET_BITS, np.arange(len(letters) + 1, dtype=_KEY_TYPE)
    )
    return Ragged((unique_keys & (BUCKETS - 1)).astype(np.int32), offsets), np.diff(
        run_starts, append=len(sorted_keys)
    )


def _tf_idf(letters: Ragged, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each text's buckets and their L2-normalized TF-IDF values.

    Counts are not sublinearly scaled, so that a text's dominant language outweighs a passage in another.
    """
    buckets, counts = _ngram_counts(letters)
    values = counts.astype(np.float32) * idf[buckets.values]
    return buckets, values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, buckets.offsets[:-1])), buckets.sizes
    )


def _compute_margins(
    feature_indices: Ragged, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    features = Ragged(values, feature_indices.offsets)
    margins = [
        features[i] @ weights.take(feature_indices[i], axis=0)
        for i in range(len(feature_indices))
    ]
    return np.array(margins, np.float64).reshape(len(feature_indices), weights.shape[1])


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)
