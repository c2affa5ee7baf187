"""Toxicity classification with multiple-instance learning.

Labels are document-level and do not say which sentences are toxic. Each sentence is scored as
1 - exp(-hazard), where the hazard is the summed weight of its cues (selected unigram, stem and
bigram features). The document score is the noisy-OR of the sentence scores: a document is toxic
unless every sentence is clean. Fitting this to the labels yields sentence scores that locate the
toxic sentences, and clean sentences do not raise the score, however many there are.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    from_list_array,
    map_texts,
    mix_hash,
    owners,
    find_run_offsets,
)
from hirelake.llm.corpus import sample_keys_per_label, doc_id_as_long, sanitize_text
from hirelake.llm.words import Characters
from hirelake.runtime import materialize

EXAMPLES_PER_LABEL = 10_000
STEM_LENGTH = 5
# Critical values of the likelihood-ratio test (G-test) at p = 0.01 and p = 0.0001. A cue must reach
# the first, and is regularised more strongly the further it falls below the second.
LEAST_EVIDENCE, FIRM_EVIDENCE = 6.63, 15.14
L2_PENALTY = 3.0
FIT_ITERATIONS = 150
NEGLIGIBLE_WEIGHT = 1e-4
# Sentence terminators: those that must be followed by whitespace, and those that apply anywhere.
SPACED_STOPS, FULL_STOPS = ".!?", "\n。！？"
SCORE_SCHEMA = (
    "doc_id long, score double, predicted int, "
    "offending array<struct<start: long, end: long, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: sorted ``cues``, their ``weights`` and the baseline hazard ``leak``."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        examples_per_label: int = EXAMPLES_PER_LABEL,
    ) -> "ToxicityModel":
        """Train on the full texts of a sample of at most twice ``examples_per_label`` ids.

        ``labels`` has columns (doc_id, toxic). Null labels are ignored, an id with conflicting
        labels counts as toxic, and identical texts are deduplicated. If either class is missing,
        the model has no cues and scores every text with the smoothed share of toxic labels.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("label")
        )
        doc_labels = materialize(
            doc_labels.dropna().join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_keys, label_counts = sample_keys_per_label(
            doc_labels, examples_per_label
        )
        examples = documents.select("doc_id", sanitize_text()).join(
            F.broadcast(sampled_keys), "doc_id"
        )
        examples = materialize(
            examples.groupBy("text").agg(F.max("label").alias("label"))
        )
        num_toxic, num_clean = examples.selectExpr(
            "count_if(label)", "count_if(NOT label)"
        ).first()
        if not num_toxic or not num_clean:
            odds = (label_counts.get(True, 0) + 0.1) / (label_counts.get(False, 0) + 1)
            return cls(np.zeros(0, np.int64), np.zeros(0), float(np.log1p(odds)))

        selected = (
            _select_significant_features(examples, num_toxic, num_clean)
            .toArrow()
            .sort_by("cue")
        )
        cues = selected["cue"].to_numpy()
        g_statistics = selected["evidence"].to_numpy()
        l2_penalties = L2_PENALTY * np.maximum(FIRM_EVIDENCE / g_statistics, 1) ** 3
        # Reweight the clean examples to restore the class balance from before downsampling.
        downsampling = {
            label: max(count / examples_per_label, 1)
            for label, count in label_counts.items()
        }
        clean_weight = downsampling[False] / downsampling[True]
        clean_counts = np.zeros(len(cues))
        clean_hits = _build_feature_bags(examples.where("NOT label"), cues).select(
            F.explode("cues").alias("cue")
        )
        clean_hits = clean_hits.groupBy("cue").count().toArrow()
        clean_counts[clean_hits["cue"].to_numpy()] = (
            clean_weight * clean_hits["count"].to_numpy()
        )
        toxic_bags = _build_feature_bags(examples.where("label"), cues).toArrow()[
            "cues"
        ]
        weights, leak = _fit_noisy_or(
            toxic_bags, clean_counts, clean_weight * num_clean, l2_penalties
        )
        keep_mask = weights > NEGLIGIBLE_WEIGHT
        return cls(cues[keep_mask], weights[keep_mask], leak)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, score, predicted, offending) per (doc_id, text) row, without a shuffle.

        ``offending`` holds the code point span and score of each sentence that is toxic on its own,
        or of the highest-scoring sentence if the text is toxic only in aggregate. Null or empty
        text gets the baseline score. Null ids and duplicate rows pass through, other columns are
        ignored, and empty input returns no rows.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"]} | self._assess(batch["text"])

        return map_texts(
            documents.select(doc_id_as_long(), sanitize_text()),
            score_batch,
            SCORE_SCHEMA,
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `score` predicts as clean, with all columns and no shuffle."""
        nested_df = documents.select(F.struct("*").alias("document"), sanitize_text())

        def filter_batch(batch: pa.RecordBatch) -> dict:
            is_clean = self._assess(batch["text"])["predicted"] == 0
            return {"document": batch["document"].filter(is_clean)}

        return map_texts(
            nested_df, filter_batch, nested_df.select("document").schema.toDDL()
        ).select("document.*")

    def _assess(self, texts: pa.Array) -> dict:
        sentences = _Sentences.of(texts)
        sentence_idx, cue_idx = sentences.hits(self.cues)
        matched, inverse = np.unique(sentence_idx, return_inverse=True)
        hazard = np.bincount(inverse, self.weights[cue_idx])
        text_idx = sentences.text[matched]
        scores = -np.expm1(-self.leak - np.bincount(text_idx, hazard, len(texts)))

        sentence_scores = -np.expm1(-hazard)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        is_flagged = (scores[text_idx] >= 0.5) & (
            sentence_scores >= np.minimum(max_scores[text_idx], 0.5)
        )
        spans = [
            sentences.start[matched][is_flagged],
            sentences.end[matched][is_flagged],
            sentence_scores[is_flagged],
        ]
        spans = pa.StructArray.from_arrays(
            list(map(pa.array, spans)), ["start", "end", "score"]
        )
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "offending": to_list_array(
                spans, np.searchsorted(text_idx[is_flagged], np.arange(len(texts) + 1))
            ),
        }


class _Sentences(NamedTuple):
    """Sentence spans and hashed features for a batch of texts.

    ``text`` (the text index), ``start`` and ``end`` have one entry per sentence. ``feature`` and
    ``sentence`` (the sentence index) have one entry per feature occurrence.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    feature: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        code_points, letters, offsets = Characters.of(texts)
        is_boundary = _matches_any_char(code_points, FULL_STOPS)
        is_boundary[1:] |= _matches_any_char(code_points[:-1], SPACED_STOPS) & (
            code_points[1:] <= ord(" ")
        )
        boundaries = np.flatnonzero(is_boundary)
        starts = np.concatenate([[0], boundaries[:-1] + 1])
        ends = boundaries + (code_points[boundaries] > ord(" "))
        text_idx = np.searchsorted(offsets, boundaries, side="right") - 1

        word_starts, word_ends = (
            np.flatnonzero(np.diff(letters > 0, prepend=False)).reshape(-1, 2).T
        )
        sentence_idx = np.searchsorted(boundaries, word_starts)
        words, stems = _hash_spans(
            letters,
            word_starts,
            [word_ends, np.minimum(word_ends, word_starts + STEM_LENGTH)],
        )
        has_stem = word_ends - word_starts >= STEM_LENGTH
        is_bigram = sentence_idx[1:] == sentence_idx[:-1]
        features = [
            words,
            mix_hash(stems[has_stem]),
            (mix_hash(words[:-1], 1) ^ words[1:])[is_bigram],
        ]
        return cls(
            text_idx,
            starts - offsets[text_idx],
            ends - offsets[text_idx],
            np.concatenate(features).view(np.int64),
            np.concatenate(
                [sentence_idx, sentence_idx[has_stem], sentence_idx[1:][is_bigram]]
            ),
        )

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, cue index) matches as two arrays."""
        cue_idx = pc.index_in(self.feature, pa.array(cues))
        is_cue = cue_idx.is_valid().to_numpy(zero_copy_only=False)
        stride = max(len(cues), 1)
        pairs = self.sentence[is_cue] * stride + cue_idx.drop_null().to_numpy()
        return np.divmod(np.unique(pairs), stride)


def _matches_any_char(code_points: np.ndarray, chars: str) -> np.ndarray:
    return np.logical_or.reduce([code_points == ord(char) for char in chars])


def _hash_spans(
    letters: np.ndarray, starts: np.ndarray, ends: list[np.ndarray]
) -> list:
    """Compute polynomial hashes of ``letters[start:end]`` from a single prefix sum."""
    powers = np.full(len(letters), GOLDEN_RATIO_64, np.uint64).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (letters * powers).cumsum()])
    inverse_powers = np.full(
        len(letters), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64
    ).cumprod()[starts]
    return [
        mix_hash((prefix_sums[end] - prefix_sums[starts]) * inverse_powers)
        for end in ends
    ]


def _select_significant_features(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> DataFrame:
    """Return (cue, evidence) for features significantly more frequent in toxic texts (G-test)."""

    def count_features(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences.of(batch["text"])
        cues, cue_idx = np.unique(sentences.feature, return_inverse=True)
        pairs = np.sort(cue_idx * batch.num_rows + sentences.text[sentences.sentence])
        cue_idx, text_idx = np.divmod(
            pairs[find_run_offsets(pairs)[:-1]], batch.num_rows
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[text_idx]
        return {
            "cue": cues,
            "toxic": np.bincount(cue_idx[is_toxic], minlength=len(cues)),
            "clean": np.bincount(cue_idx[~is_toxic], minlength=len(cues)),
        }

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            F.when(count > 0, count * F.log(total / count)).otherwise(0)
            for count in counts
        )

    partial_counts = map_texts(
        examples, count_features, "cue long, toxic long, clean long"
    )
    totals = (
        partial_counts.groupBy("cue")
        .sum("toxic", "clean")
        .toDF("cue", "toxic", "clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    conditional_entropy = entropy(toxic, clean) + entropy(
        num_toxic - toxic, num_clean - clean
    )
    g_statistic = 2 * (
        entropy(F.lit(num_toxic), F.lit(num_clean)) - conditional_entropy
    )
    has_higher_toxic_rate = (toxic > 1) & (toxic * num_clean > clean * num_toxic)
    candidates = totals.where(has_higher_toxic_rate).select(
        "cue", g_statistic.alias("evidence")
    )
    return candidates.where(F.col("evidence") >= LEAST_EVIDENCE)


def _build_feature_bags(examples: DataFrame, cues: np.ndarray) -> DataFrame:
    """Encode each example as a list of cue indices, with one entry per sentence and cue in it."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences.of(batch["text"])
        sentence_idx, cue_idx = sentences.hits(cues)
        offsets = np.searchsorted(
            sentences.text[sentence_idx], np.arange(batch.num_rows + 1)
        )
        return {"cues": to_list_array(cue_idx.astype(np.int32), offsets)}

    return map_texts(examples, encode_batch, "cues array<int>")


def _fit_noisy_or(
    toxic_bags: pa.ChunkedArray,
    clean_counts: np.ndarray,
    num_clean: float,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the cue weights and leak that maximise the L2-penalised noisy-OR likelihood.

    ``toxic_bags`` holds the cues of each toxic text; clean texts need only the per-cue totals in
    ``clean_counts``. Each expectation-maximisation step distributes responsibility for every toxic
    text over its sentences and their cues, then updates each weight from the cue's responsibility
    relative to its total count. The objective is concave, so initialisation does not matter, and
    the weight of a cue that only co-occurs with others decays.
    """
    cue_idx, offsets = from_list_array(toxic_bags)
    text_idx = owners(offsets)
    num_cues = len(l2_penalties)
    total_counts = clean_counts + np.bincount(cue_idx, minlength=num_cues)
    weights, leak = np.ones(num_cues), 0.01
    for _ in range(FIT_ITERATIONS):
        scores = -np.expm1(
            -leak - np.bincount(text_idx, weights[cue_idx], len(toxic_bags))
        )
        responsibility = weights * np.bincount(
            cue_idx, (1 / scores)[text_idx], num_cues
        )
        weights = (
            2
            * responsibility
            / (
                total_counts
                + np.sqrt(total_counts**2 + 4 * l2_penalties * responsibility)
            )
        )
        # A pseudocount of 0.5 keeps the leak above zero.
        leak = ((leak / scores).sum() + 0.5) / (len(toxic_bags) + num_clean + 1)
    return weights, float(leak)
