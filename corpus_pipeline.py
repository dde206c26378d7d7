"""Corpus preparation: from raw documents to training pieces.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor costs one stage at most:

1. quality: documents that the quality rules reject go;
2. near_duplicates: one document of each group of near duplicates stays;
3. decontamination: documents that hold a benchmark item go;
4. personal_data: personal data is masked;
5. pieces: texts get sampled SentencePiece segmentations.

Python workers get at most ``BATCH_ROWS`` rows at once, so that their memory
stays small beside the executor's: every stage lowers the session's
``spark.sql.execution.arrow.maxRecordsPerBatch`` to that number if it is larger.

All stages but the last return the columns of ``documents``. Null and empty
texts are rejected by the first stage; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.llm.decontamination import without_leaks
from pipelens.llm.near_duplicates import one_per_component
from pipelens.llm.personal_data import without_personal_data
from pipelens.llm.piece_sampling import Vocabulary, model_path, with_pieces
from pipelens.llm.quality_rules import good_documents
from pipelens.storage import Scratch


BATCH_ROWS = 1000


def small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with the session's Arrow batches held to ``BATCH_ROWS`` rows; 0 there means no limit."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        name = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
            spark.conf.set(name, BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@small_batches
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are good by the weakly supervised quality rules."""
    return good_documents(docs)


@small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, on five-word shingles at a similarity of 0.8."""
    return one_per_component(docs)


@small_batches
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an item of the ``benchmark`` table."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@small_batches
def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and ``n_chars`` counted anew."""
    clean = without_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


@small_batches
def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their piece ids."""
    return with_pieces(docs, Vocabulary(model_path()))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir), name)
    return docs
