"""Rank job descriptions by relevance to a question using BM25 (Robertson and Zaragoza, 2009)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import words
from hirelake.functions.values import collection_literal
from hirelake.operators.ordering import top_n_per_group
from hirelake.runtime import materialize, repartition_small_input

# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def rank_jobs_by_relevance(
    jobs: DataFrame, questions: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` jobs per question by BM25 score; questions are numbered from 1.

    Descriptions are scanned once and reduced to their length and matching query terms. Scoring is
    partition-local, so only per-term document counts and each task's top hits are shuffled.
    """
    query_terms = _tokenize_questions(jobs.sparkSession, questions)
    vocabulary = sorted({term for terms in query_terms for term in terms})
    descriptions = repartition_small_input(
        jobs.select("job_id", "job_description"), "job_id"
    )
    documents = materialize(
        descriptions.withColumn("words", words("job_description")).select(
            "job_id",
            F.array_size("words").alias("length"),
            F.filter("words", lambda term: term.isin(vocabulary)).alias("hits"),
        )
    ).where("length > 0")

    num_docs, mean_length = documents.agg(F.count("*"), F.avg("length")).first()
    doc_freqs = (
        documents.select(F.explode(F.array_distinct("hits")))
        .groupBy("col")
        .count()
        .collect()
    )
    idf_by_term = {
        term: math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        for term, doc_freq in doc_freqs
    }
    idf = collection_literal(idf_by_term, "map<string,double>")
    relative_length = F.col("length") / (mean_length or 1.0)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)

    def add_term_score(acc: Column, term: Column) -> Column:
        term_freq = F.size("hits") - F.size(F.array_remove("hits", term))
        term_score = idf[term] * (BM25_K1 + 1) / (1 + length_norm / term_freq)
        return acc + F.when(F.array_contains("hits", term), term_score).otherwise(0.0)

    all_questions = collection_literal(query_terms, "array<array<string>>")
    relevance = F.aggregate("question", F.lit(0.0), add_term_score)
    scored = (
        documents.select("*", F.posexplode(all_questions).alias("pos", "question"))
        .where(F.arrays_overlap("question", "hits"))
        .select(
            (F.col("pos") + 1).alias("question_id"),
            "job_id",
            relevance.alias("relevance"),
        )
    )
    sort_order = [F.round("relevance", 6).desc(), "job_id"]
    return top_n_per_group(
        scored, ["question_id"], sort_order, limit, "hit_rank"
    ).select("question_id", "hit_rank", "job_id", "relevance")


def _tokenize_questions(
    spark: SparkSession, questions: Sequence[str]
) -> list[list[str]]:
    """Return the distinct terms of each question, using the same tokenizer as the descriptions."""
    texts = collection_literal(list(questions), "array<string>")
    tokenized = F.transform(texts, lambda text: F.array_distinct(words(text)))
    return spark.range(1, numPartitions=1).select(tokenized).first()[0]
