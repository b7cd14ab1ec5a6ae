"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the stage before it wrote.  ``run`` writes the results to
the shared checkpoint folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.llm.decontamination import drop_contaminated
from keyfold.llm.jaccard import keep_one_of_each
from keyfold.llm.line_dedup import remove_repeated_passages
from keyfold.llm.packing import pack_documents
from keyfold.llm.queries import labelled
from keyfold.llm.tables import stored
from keyfold.llm.toxicity import drop_toxic, fit_toxicity
from keyfold.sources.tables import load


_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Documents that a task hands to Python at once, where the session keeps Spark's default of 10,000.
BATCH_ROWS = 2_000


def _limit_batches(spark: SparkSession) -> None:
    """Documents are long rows: with Spark's default number of them in a batch, its copies take up much of an executor."""
    if spark.conf.get(_BATCH_CONF) == "10000":
        spark.conf.set(_BATCH_CONF, BATCH_ROWS)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are toxic with a chance of at least 0.7; null and empty texts, and texts without letters, stay.

    Rows are judged one by one, so repeated ones share their fate.
    """
    _limit_batches(spark)
    return drop_toxic(docs, fit_toxicity(labelled(docs, load(spark, sf_dir, "labels"), "toxic", 3, 1)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines that another document holds too.

    Null, empty and blank texts stay as they are; a text of which nothing is left goes.
    """
    _limit_batches(spark)
    return remove_repeated_passages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles.

    Repeated rows count as copies; null, empty and blank texts all stay.
    """
    _limit_batches(spark)
    return keep_one_of_each(docs, n=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark; null and empty texts stay."""
    _limit_batches(spark)
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out all tokens in sequences of 2048; a null or empty text is its end token only, and longer ones are cut."""
    _limit_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages; returns the last stage's rows."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
