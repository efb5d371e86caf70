"""Clean, deduplicate and pack a corpus for training.

``run`` takes the stored ``documents`` through the stages one after another.  What
a stage keeps is written to the shared checkpoint folder before the next reads it,
so a lost executor costs no more than tasks of the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import exact_dedup, near_dedup, packing, surrogates, toxicity
from basketry.llm.shared import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose score reaches the threshold; the labels beside them teach the score."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.learn(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each text once."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_dedup.drop_near_copies(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data, by the secret of the session."""
    return surrogates.replace_personal_data(docs, surrogates.session_secret(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the token ids and the place of each piece.

    ``packing.sequences`` joins them to whole training sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
