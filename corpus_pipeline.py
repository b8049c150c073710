"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept; ``folder`` holds the tables of labels and benchmark items.  All but the
last return the columns of ``docs`` unchanged.  Rows are told apart by a number
of their own, so null or repeated ids lose or double nothing.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.contamination import find_passages
from cellpulse.llm.exact_dedup import exact_duplicates
from cellpulse.llm.near_dedup import near_duplicates
from cellpulse.llm.packing import pack_documents
from cellpulse.llm.tables import stored, table
from cellpulse.llm.toxicity import TOXIC_FROM, toxicity_score, trained_model


def _as_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, text) where the id is the whole row, for operators that take each row alone."""
    return docs.select(F.struct(*docs.columns).alias("doc_id"), "text")


def _numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every whole row, known by its place in the stored files; a table that is in no file is stored first."""
    doc = F.struct(*docs.columns).alias("doc")
    try:
        return docs.select(F.struct("_metadata.file_path", "_metadata.row_index").alias("row"), doc)
    except AnalysisException:
        return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered_documents")


def _one_of_each(docs: DataFrame, duplicates) -> DataFrame:
    """The rows of ``docs`` that ``duplicates`` marks as kept."""
    rows = _numbered(docs)
    judged = duplicates(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return rows.join(judged.where("kept").select("doc_id.row"), "row", "left_semi").select("doc.*")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = trained_model(docs, table(spark, folder, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the largest id."""
    return _one_of_each(docs, exact_duplicates)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least id."""
    return _one_of_each(docs, near_duplicates)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_passages(_as_ids(docs), table(spark, folder, "benchmark"))
    return found.where("not contaminated").select("doc_id.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the remaining documents stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("benchmark_passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents; what each one returns is kept in the shared folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
