"""Build a training mix from raw documents: filter by quality and language, deduplicate, decontaminate and mix.

Each stage consumes the output of the previous one. ``run`` checkpoints every stage's output to shared storage,
so losing an executor requires recomputing at most part of one stage.

Every stage processes long texts without truncation, accepts nulls in any column, passes through extra columns
regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from laytime.llm import mixing
from laytime.llm.decontamination import Decontaminator
from laytime.llm.jaccard import JaccardJoin
from laytime.llm.language import LanguageClassifier
from laytime.llm.quality import QualityClassifier
from laytime.llm.tables import read_corpus_table
from laytime.session import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows get the same score. Documents scoring exactly 0.5 are
    kept. If no document is labelled, all are kept.
    """
    return (
        QualityClassifier()
        .fit(docs, read_corpus_table(spark, sf_dir, "labels"))
        .keep_good(docs)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not confidently classified as one of the corpus languages.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still classified by
    their text. Duplicate rows get the same result, and documents with a probability of exactly 0.5 are kept.
    """
    return LanguageClassifier().fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and duplicate rows are reduced to one. Empty texts are duplicates of each other; a null
    text never matches another document.
    """
    return JaccardJoin().keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item.

    Null and empty texts count as clean. Duplicate rows get the same result; rows that only share an id are
    evaluated independently.
    """
    return Decontaminator().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights 1, 2, 3, using their total word count as the budget.

    The null source sorts last, texts without words are dropped, and duplicate rows count as separate documents.
    The added ``epoch`` and ``words`` columns overwrite existing columns with those names.
    """
    return mixing.build_mix(docs, mixing.cyclic_weights(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
