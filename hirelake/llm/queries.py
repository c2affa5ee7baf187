"""Jobs that run the training-data operators on a data directory with production settings.

The model scoring jobs exclude a fixed fold of the documents from training and flag it as
``held_out``, so that model quality can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from hirelake.llm import exact_dedup, near_dedup
from hirelake.llm.corpus import is_in_fold, read_corpus
from hirelake.llm.domains import DomainClassifier
from hirelake.llm.html_extraction import extract_pages
from hirelake.llm.language_id import LanguageModel
from hirelake.llm.licences import scan_licences
from hirelake.llm.lm_scoring import NgramModel
from hirelake.llm.mixing import compute_mixing_rates
from hirelake.llm.packing import pack_documents
from hirelake.llm.quality import assess_quality
from hirelake.llm.toxicity import ToxicityModel

EOS_TOKEN_ID = 2
DOMAIN_COLUMN = "lang"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.exact_duplicates(read_corpus(spark, data_dir)).drop("row")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a bigram model trained on 6/7 of the corpus."""
    documents = read_corpus(spark, data_dir)
    held_out = is_in_fold(2, 7)
    return _with_held_out_flag(
        NgramModel.train(documents.where(~held_out)).score(documents), held_out
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of their five-word shingles."""
    return near_dedup.near_duplicates(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return pack_documents(read_corpus(spark, data_dir), EOS_TOKEN_ID)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_pages(read_corpus(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after boilerplate removal."""
    return assess_quality(read_corpus(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and flagged sentences, training on 4/5 of the labels."""
    documents = read_corpus(spark, data_dir)
    held_out = is_in_fold(0, 5)
    model = ToxicityModel.train(
        documents, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return _with_held_out_flag(model.score(documents), held_out)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document matches or declares, and the most restrictive one."""
    return scan_licences(read_corpus(spark, data_dir))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling rates and copy counts for the largest mix that upweights rarer languages."""
    documents = read_corpus(spark, data_dir)
    return compute_mixing_rates(
        documents, DomainClassifier.train(documents, DOMAIN_COLUMN)
    ).drop("row")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    documents = read_corpus(spark, data_dir)
    held_out = is_in_fold(2, 4)
    return _with_held_out_flag(
        LanguageModel.train(documents.where(~held_out)).predict(documents), held_out
    )


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
