"""Jobs that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laytime.llm import mixing
from laytime.llm.decontamination import Decontaminator
from laytime.llm.frames import in_fold
from laytime.llm.html_text import extract_text
from laytime.llm.jaccard import JaccardJoin
from laytime.llm.language import LanguageClassifier
from laytime.llm.neighbours import GraphIndex
from laytime.llm.quality import QualityClassifier
from laytime.llm.tables import read_corpus_table
from laytime.llm.warc import WarcWriter, read_warc
from laytime.session import new_output_path

QUERY_ID_MODULUS = 100


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and locate the closest match in each."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().flag(documents, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third are ``held_out``: their labels are excluded from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", folds=3, fold=1)
    scored = (
        QualityClassifier().fit(documents, labels.where(~held_out)).score(documents)
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "passages",
        "focus_weight",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    allocations = mixing.allocate_words(documents, mixing.cyclic_weights(documents))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    graph_index = GraphIndex()
    return graph_index.search(
        graph_index.build(embeddings),
        embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def nearest_embeddings_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of ``nearest_embeddings`` against a brute-force search."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    graph_index = GraphIndex()
    return graph_index.recall(
        graph_index.build(embeddings),
        embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of every page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "title", "text"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``<output_dir>/archives``, and return the records read back from them."""
    archive_dir = f"{output_dir or new_output_path(spark, 'pages')}/archives"
    WarcWriter().write(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out``: they are excluded from training entirely."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=4, fold=2)
    predictions = (
        LanguageClassifier().fit(documents.where(~held_out)).predict(documents)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
