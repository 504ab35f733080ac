"""Turns raw documents into mixed, encoded training text.

Each stage is a function of (spark, docs, folder); its result is written as
Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.llm.bpe import encode_documents
from contactflow.llm.mixing import mix_documents
from contactflow.llm.passages import drop_repeated_passages
from contactflow.llm.quality import keep_good_documents
from contactflow.llm.simhash import keep_one_of_each_group
from contactflow.llm.storage import stored
from contactflow.tables import load

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
