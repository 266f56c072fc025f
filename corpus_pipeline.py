"""Turn a table of documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
last returns the packed pieces. Rows without a ``doc_id`` pass the stages that
drop documents by id.
"""

from pyspark.sql import DataFrame, SparkSession

from cairn.llm.decontaminate import contamination
from cairn.llm.exact_dedup import exact_duplicates
from cairn.llm.near_dedup import near_duplicates
from cairn.llm.packing import pack_documents
from cairn.llm.staging import staged
from cairn.llm.toxicity import fit_toxicity, without_toxic
from cairn.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    # The dropped ids grow with the corpus, so they are joined by merge.
    return docs.join(dropped.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    return _without(docs, near_duplicates(docs, percent=80).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each from stored rows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
