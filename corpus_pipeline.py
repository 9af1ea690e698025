"""From raw documents to a training mix, stage by stage.

Each stage gets what the one before kept, and its result is written to the shared
folder and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from courtline.llm.common import documents, staged

STAGES = [
    ("quality rules", quality_rules.keep_good_documents),
    ("line dedup", line_dedup.drop_repeated_lines),
    ("near-duplicate documents", simhash.keep_one_of_each),
    ("benchmark decontamination", decontamination.keep_uncontaminated),
    ("mix to target weights", mixing.mix_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
