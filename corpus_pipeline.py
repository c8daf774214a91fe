"""From raw documents to shards ready for training.

Five stages in turn: toxic documents go, one document of each group of near
duplicates stays, documents with benchmark passages go, sources are mixed to
their target weights, and the mix is cut into shards.  Each stage reads what
the one before has stored.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.partitionBy("shard").parquet("/data/shards")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexloom.llm import decontaminate, mixing, sharding, simhash, toxicity
from hexloom.llm.jobs import learnable, table
from hexloom.session import checkpointed


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the folder's labels does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, learnable(table(spark, folder, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits at most."""
    return simhash.drop_near_duplicates(docs, shingle=3, most_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside benchmark passages."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return sharding.assign_shards(sharding.with_bits(docs)).select("doc.*", "shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, folder))
    return docs
