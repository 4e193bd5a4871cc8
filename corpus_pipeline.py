"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage before it
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.long_repeats import without_long_repeats
from matchlake.llm.queries import REPEAT_BYTES, packed_documents
from matchlake.llm.repetition import drop_repetitive
from matchlake.llm.simhash import drop_near_duplicates
from matchlake.llm.storage import store, temporary_tables
from matchlake.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return drop_repetitive(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return without_long_repeats(docs, REPEAT_BYTES).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what each returns is stored before the next reads it.

    The tables a stage writes on its way are deleted once its output is stored.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        with temporary_tables(spark):
            docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"), keep=True)
    return STAGES[-1][1](spark, docs, data_dir)
