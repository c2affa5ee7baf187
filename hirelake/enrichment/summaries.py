"""Summaries of text analysis results and their agreement with the language service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.sentiment import capitalize_label
from hirelake.operators.ordering import top_n
from hirelake.runtime import union_all

# Preview row limits for scored postings and for each annotation type (phrases, entities).
PREVIEW_POSTINGS = 5
PREVIEW_ANNOTATIONS = 10


def count_by_label(df: DataFrame, label_column: str) -> DataFrame:
    """Count ``postings`` per capitalised sentiment label, excluding null labels."""
    return (
        df.where(F.isnotnull(label_column))
        .groupBy(capitalize_label(label_column).alias("sentiment_label"))
        .agg(F.count("*").alias("postings"))
    )


def compute_coverage(analysis_df: DataFrame) -> DataFrame:
    """Count extracted phrases and entities and their distinct jobs, overall and per entity type.

    ``analysis_df`` must have ``job_id`` and the array columns ``key_phrases`` and ``entities``.
    """

    def count_struct(
        measure: str, entity_type: Column, element_count: Column
    ) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            entity_type.alias("entity_type"),
            element_count.alias("elements"),
        )

    kinds = ("key_phrases", "entities")
    totals = F.array(
        *(count_struct(kind, F.lit(""), F.array_size(kind)) for kind in kinds)
    )
    type_counts = F.transform(
        "entities.entity_type",
        lambda entity_type: count_struct("entity_type", entity_type, F.lit(1)),
    )
    all_counts = F.concat(totals, F.coalesce(type_counts, F.array()))
    counts_df = analysis_df.select("job_id", F.inline(all_counts)).where("elements > 0")
    zero_counts_df = analysis_df.sparkSession.range(1).select(
        F.inline(F.array(*(count_struct(kind, F.lit(""), F.lit(0)) for kind in kinds)))
    )
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("measure", "entity_type")
        .agg(
            F.sum("elements").alias("elements"),
            F.count_distinct("job_id").alias("job_count"),
        )
    )


def compute_agreement(
    analysis_df: DataFrame, parsed_replies_df: DataFrame
) -> DataFrame:
    """Return one row of case-insensitive metrics against the language service: label agreement,
    plus phrase and entity name precision and recall over the replies with a valid payload.
    """

    def normalize(df: DataFrame, label_column: str) -> DataFrame:
        array_columns = {"phrase": "key_phrases", "entity": "entities.entity_name"}
        return df.selectExpr(
            "ingest_seq",
            f"lower({label_column}) AS label",
            *(
                f"array_distinct(transform({column}, name -> lower(name))) AS {kind}"
                for kind, column in array_columns.items()
            ),
        )

    service_df = parsed_replies_df.withColumn(
        "key_phrases", F.col("key_phrases.phrase")
    )
    predicted_df = normalize(analysis_df, "sentiment_label")
    reference_df = normalize(service_df, "sentiment")
    metrics = [
        "try_divide(count_if(ours.label = theirs.label), count(theirs.label)) AS labels"
    ]
    for kind in ("phrase", "entity"):
        true_positives = f"sum(array_size(array_intersect(ours.{kind}, theirs.{kind})))"
        predicted_count = (
            f"sum(array_size(ours.{kind})) FILTER (WHERE theirs.{kind} IS NOT NULL)"
        )
        metrics.append(
            f"try_divide({true_positives}, {predicted_count}) AS {kind}_precision"
        )
        metrics.append(
            f"try_divide({true_positives}, sum(array_size(theirs.{kind}))) AS {kind}_recall"
        )
    return (
        predicted_df.alias("ours")
        .join(reference_df.alias("theirs"), "ingest_seq")
        .selectExpr(*metrics)
    )


def build_preview(analysis_df: DataFrame) -> DataFrame:
    """Combine the first scored postings, phrases and entities into one preview DataFrame."""
    scored_df = analysis_df.where("analysed").selectExpr(
        "*", "0 AS pos", "sentiment_label AS found", "sentiment_score AS confidence"
    )
    phrases_df = analysis_df.selectExpr("*", "posexplode(key_phrases) AS (pos, found)")
    entities_df = analysis_df.selectExpr("*", "posexplode(entities)").selectExpr(
        "*", "col.entity_name AS found", "col.entity_type", "col.confidence"
    )

    def build_section(
        name: str, df: DataFrame, limit: int, *extra_columns: str
    ) -> DataFrame:
        top_df = top_n(df, ["ingest_seq", "pos"], limit, "line")
        output_columns = ("line", "ingest_seq", "job_id", "found", *extra_columns)
        return top_df.select(F.lit(name).alias("section"), *output_columns)

    sections = [
        build_section("sentiment", scored_df, PREVIEW_POSTINGS, "confidence"),
        build_section("phrase", phrases_df, PREVIEW_ANNOTATIONS),
        build_section(
            "entity", entities_df, PREVIEW_ANNOTATIONS, "confidence", "entity_type"
        ),
    ]
    return union_all(sections, fill_missing=True)
