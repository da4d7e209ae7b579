"""Prepare a document collection for training: filter, deduplicate, decontaminate, mask and pack it.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns the packed pieces.  Between stages the documents
are written to the shared folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.decontaminate import remove_contamination
from sociolab.llm.packing import pack_documents
from sociolab.llm.personal import mask_personal_data, train_field
from sociolab.llm.quality import score_quality, train_on_tables
from sociolab.llm.simhash import drop_near_duplicates
from sociolab.llm.texts import read_table
from sociolab.llm.tokens import vocabulary_path
from sociolab.session import checkpoint_dir


def count_chars(docs: DataFrame) -> DataFrame:
    """Bring the character count, if there is one, up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier accepts."""
    model = train_on_tables(spark, data_dir, docs)
    row = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return score_quality(row, model).where("predicted = 1").select("_row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text, less the benchmark passages they hold."""
    return count_chars(remove_contamination(docs, read_table(spark, data_dir, "benchmark")))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and the character count brought up to date."""
    return count_chars(mask_personal_data(docs, train_field(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in the training sequences."""
    return pack_documents(docs.select("doc_id", "text"), vocabulary_path())


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", mask_people),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; every run writes to a folder of its own."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
