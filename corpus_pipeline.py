"""From raw documents to training shards: five stages, each on all that the one before it kept.

Each stage takes (spark, docs, data_dir) and returns documents with the columns they came with; the last adds the shard and
the slot in it. ``run`` stores every stage's documents in the shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import decontamination, mixing, sharding, simhash, toxicity
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain doesn't reject."""
    return toxicity.remove_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics."""
    return mixing.sample_mixture(docs).where("selected").select("document.*")


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard and slot; columns of those names are replaced."""
    dealt = sharding.assign_shards(docs.drop("shard", "slot"), sharding.SHARDS, sharding.text_bytes(), ["doc_id"])
    return dealt.select("document.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
