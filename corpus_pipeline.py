"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask secrets, pack.

Every stage takes the documents that the one before it wrote. All but the last
return documents; the last returns the pieces of the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.decontamination import drop_contaminated
from basketlens.llm.documents import read_documents
from basketlens.llm.near_duplicates import keep_one_of_each_class
from basketlens.llm.packing import pack_stage
from basketlens.llm.quality import keep_good_documents
from basketlens.llm.secrets import mask_document_secrets
from basketlens.session import fresh_dir

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_document_secrets),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``, writing each result to the shared folder."""
    folder = fresh_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
