"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Each result
is materialized as Parquet in the shared directory before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.corpus import read_corpus
from hirelake.llm.domains import DomainClassifier
from hirelake.llm.exact_dedup import drop_exact_duplicates
from hirelake.llm.mixing import mix_documents
from hirelake.llm.near_dedup import drop_near_duplicates
from hirelake.llm.packing import pack_documents
from hirelake.llm.queries import DOMAIN_COLUMN, EOS_TOKEN_ID
from hirelake.llm.toxicity import ToxicityModel
from hirelake.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    model = ToxicityModel.train(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains so that each domain has its target token share."""
    return mix_documents(docs, DomainClassifier.train(docs, DOMAIN_COLUMN))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 1,024 tokens."""
    return pack_documents(docs, EOS_TOKEN_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
