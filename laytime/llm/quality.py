"""A quality classifier that learns attention over passages from document-level labels.

Each document is a bag of passages. Character and word features are extracted per passage, and ``attention``
encodes, weights and scores the passages. Feature extraction runs on the executors, the network is trained
on a bounded sample, and scoring is a single pass over the corpus without a shuffle.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from laytime.llm import attention
from laytime.llm.frames import with_struct_fields
from laytime.llm.sampling import SampleLimits, collect_sample, sample_labelled_documents
from laytime.llm.text import (
    Ragged,
    hash_ngrams,
    apply_text_udf,
    to_struct_array,
    map_code_points,
    tokenize,
)

(
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _BLANK,
    _LINE_END,
    _STOP,
    _PAUSE,
    _OTHER_PUNCTUATION,
    _SYMBOL,
) = range(9)
_NUM_CHAR_CLASSES = 9
_NUM_WORD_LENGTH_BINS = 16
_NUM_WORD_BUCKETS = 64
# Passages contain few words, so vocabulary features are noisy and are down-weighted relative to the others.
_VOCABULARY_WEIGHT = 0.25
_NUM_REPETITION_FEATURES = 3
NUM_FEATURES = (
    _NUM_CHAR_CLASSES**2
    + _NUM_WORD_LENGTH_BINS
    + _NUM_WORD_BUCKETS
    + _NUM_REPETITION_FEATURES
)

_RESULT_SCHEMA = "score double, predicted int, passages int, focus_start int, focus_end int, focus_weight double"


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the maximum passage length it uses."""

    weights: attention.Weights
    passage_characters: int

    def judgement(self, text: Column | str = "text") -> Column:
        """Return a struct column with the fields documented in ``score``."""
        return apply_text_udf(self._judge, _RESULT_SCHEMA, text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, and ``predicted``, which is 1 when ``score >= 0.5``.

        Also adds the number of ``passages``, and ``focus_start``, ``focus_end`` and ``focus_weight`` for the
        passage with the highest attention weight (the first on ties). A null or empty text counts as one
        empty passage. Long texts are not truncated. Every row is scored, including duplicates.
        """
        field_names = [
            "score",
            "predicted",
            "passages",
            "focus_start",
            "focus_end",
            "focus_weight",
        ]
        return with_struct_fields(documents, self.judgement(), field_names)

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents that score at least ``min_score``, leaving their columns unchanged."""
        return documents.where(self.judgement()["score"] >= min_score)

    def _judge(self, code_points: Ragged) -> pa.StructArray:
        starts = passage_starts(code_points, self.passage_characters)
        result = attention.forward(
            self.weights, extract_passage_features(code_points, starts)
        )
        top_passages = np.lexsort((-result.attention, starts.owners()))[
            starts.offsets[:-1]
        ]
        bounds = np.append(starts.values, len(code_points.values))

        def to_text_offsets(positions: np.ndarray) -> np.ndarray:
            return np.clip(
                positions - code_points.offsets[:-1] - 1, 0, code_points.sizes - 2
            ).astype(np.int32)

        return to_struct_array(
            score=result.scores,
            predicted=(result.scores >= 0.5).astype(np.int32),
            passages=starts.sizes.astype(np.int32),
            focus_start=to_text_offsets(bounds[top_passages]),
            focus_end=to_text_offsets(bounds[top_passages + 1]),
            focus_weight=result.attention[top_passages],
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Training configuration for a ``QualityModel``. ``sample`` limits the size of the labelled training set."""

    sample: SampleLimits = SampleLimits(documents=10_000, text_bytes=32 << 20)
    passage_characters: int = 512
    hidden: int = 24
    steps: int = 800
    batch: int = 64
    rate: float = 0.02
    decay: float = 0.02
    seed: int = 0

    def fit(
        self, documents: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels``. If there are none, every text scores 0.5."""

        def extract_features(code_points: Ragged) -> pa.ListArray:
            bags = extract_passage_features(
                code_points, passage_starts(code_points, self.passage_characters)
            )
            return Ragged(bags.values.ravel(), bags.offsets * NUM_FEATURES).to_arrow()

        valid_labels = labels.select(
            "doc_id", col(label_col).cast("int").alias("label")
        ).where("label IN (0, 1)")
        sample = sample_labelled_documents(documents, valid_labels, self.sample)
        targets, flat_features = collect_sample(
            sample, "label", apply_text_udf(extract_features, "array<float>")
        )
        weights = attention.train(
            Ragged(
                flat_features.values.reshape(-1, NUM_FEATURES),
                flat_features.offsets // NUM_FEATURES,
            ),
            targets,
            hidden=self.hidden,
            steps=self.steps,
            batch=self.batch,
            rate=self.rate,
            decay=self.decay,
            seed=self.seed,
        )
        return QualityModel(weights, self.passage_characters)


def passage_starts(code_points: Ragged, max_length: int) -> Ragged:
    """Return start offsets that split each text into the fewest evenly sized passages of at most ``max_length``."""
    counts = -(-code_points.sizes // max_length)
    text_ids = np.repeat(np.arange(len(code_points)), counts)
    ordinals = np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
    return Ragged.of_sizes(
        code_points.offsets[text_ids]
        + ordinals * code_points.sizes[text_ids] // counts[text_ids],
        counts,
    )


def extract_passage_features(code_points: Ragged, starts: Ragged) -> Ragged:
    """Return one row of ``NUM_FEATURES`` features per passage, grouped by text.

    Features are square roots of the relative frequencies of character class bigrams, word lengths, hashed
    words, consecutive duplicate words, words repeated within the passage, and trigrams repeated within the text.
    """
    num_passages = len(starts.values)
    char_passage_ids = np.repeat(
        np.arange(num_passages), np.diff(starts.values, append=len(code_points.values))
    )

    def sqrt_frequencies(
        passage_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(
            counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), dtype=np.float32
        )

    char_classes = map_code_points(code_points.values, _classify_character, np.uint8)
    class_bigrams = char_classes * _NUM_CHAR_CLASSES + np.append(
        char_classes[1:], np.uint8(_BLANK)
    )

    tokens = tokenize(code_points)
    hashes = tokens.hashes.values
    word_passage_ids = char_passage_ids[tokens.starts]
    passage_word_keys = hashes + word_passage_ids
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = passage_word_keys[1:] == passage_word_keys[:-1]
    trigrams = hash_ngrams(tokens.hashes, 3)
    trigram_passage_ids = word_passage_ids[
        np.arange(len(trigrams.values))
        + (tokens.hashes.offsets - trigrams.offsets)[trigrams.owners()]
    ]
    feature_groups = [
        sqrt_frequencies(char_passage_ids, class_bigrams, _NUM_CHAR_CLASSES**2),
        sqrt_frequencies(
            word_passage_ids,
            np.minimum(tokens.ends - tokens.starts, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
        ),
        sqrt_frequencies(
            word_passage_ids, hashes & (_NUM_WORD_BUCKETS - 1), _NUM_WORD_BUCKETS
        )
        * _VOCABULARY_WEIGHT,
        sqrt_frequencies(word_passage_ids, repeats_previous, 2)[:, 1:],
        sqrt_frequencies(word_passage_ids, _flag_duplicates(passage_word_keys), 2)[
            :, 1:
        ],
        sqrt_frequencies(
            trigram_passage_ids,
            _flag_duplicates(trigrams.values + trigrams.owners()),
            2,
        )[:, 1:],
    ]
    return Ragged(np.hstack(feature_groups), starts.offsets)


def _flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes whose low bits occur earlier. Each index is packed below those bits, so one plain sort suffices."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(hashes << index_bits | np.arange(len(hashes)))
    duplicates = packed[1:][packed[1:] >> index_bits == packed[:-1] >> index_bits]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicates & ((1 << index_bits) - 1)] = True
    return is_duplicate


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _BLANK
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "P":
        return (
            _STOP
            if character in ".。"
            else _PAUSE if character in ",;:，、" else _OTHER_PUNCTUATION
        )
    return _DIGIT if category[0] == "N" else _SYMBOL
