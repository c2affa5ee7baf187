"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a logistic classifier over hashed
character n-grams. A text is assigned the language with the nearest codeword under loss-weighted
decoding (Escalera, Pujol and Radeva, 2008): each bit's loss is weighted by that bit's reliability
for the language, so a few misclassified bits are corrected by the others.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import lengths_to_offsets, sum_lists, map_groups, map_texts
from hirelake.llm.corpus import doc_id_as_long, sample_labelled_texts, sanitize_text
from hirelake.llm.words import Characters
from hirelake.runtime import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1_000
EXAMPLES_PER_TASK = 400
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 16
# Classifiers are trained on snippets of this many characters so that they work on short texts.
SNIPPET_LENGTH = 24
SNIPPETS_PER_STEP = 256
MIN_STEPS = 150
LEARNING_RATE = 0.2
# A prediction is ambiguous unless its score exceeds the runner-up's by at least this margin.
MIN_SCORE_MARGIN = 0.5
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``, with n-gram ``weights`` and ``reliability`` for each bit."""

    languages: list[str]
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def train(
        cls, documents: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
    ) -> "LanguageModel":
        """Train on a sample of at most ``examples_per_language`` full texts per ``lang``.

        Each task fits all bit classifiers on one shard of the examples, and the resulting weights
        are averaged.
        """
        labelled_df = documents.select("doc_id", "text", F.col("lang").alias("label"))
        examples_df, label_counts = sample_labelled_texts(
            labelled_df, examples_per_language
        )
        languages = list(label_counts)
        code = build_code_matrix(len(label_counts))
        num_examples = sum(
            min(count, examples_per_language) for count in label_counts.values()
        )
        num_shards = max(math.ceil(num_examples / EXAMPLES_PER_TASK), 1)
        sharded_df = examples_df.withColumn(
            "share", F.pmod(F.xxhash64("row"), F.lit(num_shards))
        )
        fit_shard = partial(_fit_partition, languages=languages, code=code)
        shard_models_df = map_groups(
            sharded_df, ["share"], fit_shard, "bit long, weights binary, right binary"
        )

        weights = np.zeros((code.shape[1], NUM_FEATURES))
        correct_counts = np.ones(code.shape)
        for row in materialize(shard_models_df).toLocalIterator():
            weights[row.bit] += np.frombuffer(row.weights, np.float32)
            correct_counts[:, row.bit] += np.frombuffer(row.right)
        return cls(
            languages,
            np.float32(weights / num_shards),
            correct_counts / correct_counts.mean(1, keepdims=True),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, ambiguous) per (doc_id, text) row, without a shuffle.

        Null texts and texts without letters are labelled ``und`` with a score of 0, as is every
        text if the model was trained without labels. Ties are broken by language name. Null ids and
        duplicate rows are preserved, other columns are ignored, and an empty input returns no rows.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_batch(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"]} | broadcast_model.value._decide(
                batch["text"]
            )

        return map_texts(
            documents.select(doc_id_as_long(), sanitize_text()),
            predict_batch,
            PREDICTION_SCHEMA,
        )

    def _decide(self, texts: pa.Array) -> dict:
        feature_ids, offsets = _hash_char_ngrams(texts)
        weight_sums = [
            sum_lists(weights.take(feature_ids).sum(0, float), offsets)
            for weights in self.weights
        ]
        # Average the margins per snippet so that mixed-language texts get low confidence.
        margins = (
            np.stack(weight_sums, 1)
            / np.maximum(np.diff(offsets) / SNIPPET_LENGTH, 1)[:, None]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Prepend two zero columns as placeholders for "und" and for a missing runner-up.
        probabilities = np.pad(
            self.decode(margins) * has_letter[:, None], ((0, 0), (2, 0))
        )
        runner_up_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take(probabilities.argmax(1)),
            "score": top_score,
            "ambiguous": top_score - runner_up_score < MIN_SCORE_MARGIN,
        }

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to language probabilities using weighted logistic codeword loss."""
        code = build_code_matrix(len(self.languages))
        distance = sum(
            np.logaddexp(0, -sign * margins) @ (self.reliability * (code == sign)).T
            for sign in (1, -1)
        )
        # Any two codewords differ in half their bits, and those bits carry redundant evidence.
        distance /= math.ceil(code.shape[1] / 2)
        likelihoods = np.exp(distance.min(1, keepdims=True, initial=np.inf) - distance)
        return likelihoods / likelihoods.sum(1, keepdims=True)


def build_code_matrix(languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for up to five languages, Hadamard otherwise."""
    language_ids = np.arange(languages)[:, None]
    if languages <= 5:
        bits = np.arange(1, 2 ** max(languages - 1, 1)) >> language_ids
    else:
        common_bits = language_ids & np.arange(1, 2 ** (languages - 1).bit_length())
        bits = sum(common_bits >> shift for shift in range(languages.bit_length()))
    return 1 - 2 * (bits & 1)


def _hash_char_ngrams(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram feature ids (one row per n-gram length) and each text's offsets.

    One n-gram of each length ends at every letter and word end. N-grams do not extend past the
    start of their word.
    """
    _, letters, offsets = Characters.of(texts)
    in_word = np.roll(letters, 1) > 0
    is_ngram_end = in_word | (letters > 0)
    letters = letters[is_ngram_end]
    in_word = in_word[is_ngram_end]
    feature_ids = np.empty((MAX_NGRAM_LENGTH, len(letters)), np.uint16)
    hashes = np.zeros_like(letters)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes ^ hashes >> 15, 1) * in_word
            + letters
            + np.uint32(length + 1 << 21)
        )
        hashes *= np.uint32(0x9E3779B1)
        feature_ids[length] = hashes >> 16
    return feature_ids, lengths_to_offsets(is_ngram_end)[offsets]


def _fit_partition(
    examples: pa.Table, languages: list[str], code: np.ndarray
) -> pa.Table:
    """Fit each bit's classifier with AdaGrad.

    The ``right`` column counts the snippets classified correctly before each weight update.
    """
    examples, snippets = examples.sort_by("text"), []
    for language in languages:
        feature_ids = _hash_char_ngrams(
            examples.filter(pc.field("label") == language)["text"]
        )[0].T
        num_snippets = math.ceil(len(feature_ids) / SNIPPET_LENGTH)
        snippets.append(
            np.resize(feature_ids, (num_snippets, SNIPPET_LENGTH * MAX_NGRAM_LENGTH))
        )
    labels = np.repeat(np.arange(len(languages)), list(map(len, snippets)))
    snippets = np.concatenate(snippets)
    num_steps = (
        max(math.ceil(len(labels) / SNIPPETS_PER_STEP), MIN_STEPS) if len(labels) else 0
    )
    shuffled_indices = np.random.default_rng(0).permutation(len(labels))

    weights = np.zeros((code.shape[1], NUM_FEATURES), np.float32)
    grad_sq_sums = np.ones_like(weights)
    correct_counts = np.zeros(code.T.shape)
    for batch_indices in np.resize(shuffled_indices, (num_steps, SNIPPETS_PER_STEP)):
        active_ids, inverse = np.unique(
            snippets[batch_indices].ravel(), return_inverse=True
        )
        for bit, signs in enumerate(code[labels[batch_indices]].T):
            margins = signs * weights[bit, active_ids][inverse].reshape(
                len(batch_indices), -1
            ).sum(1)
            correct_counts[bit] += np.bincount(
                labels[batch_indices], margins > 0, len(languages)
            )
            residuals = np.repeat(
                signs * np.exp(-np.logaddexp(0, margins)), snippets.shape[1]
            )
            gradient = np.bincount(inverse, residuals)
            grad_sq_sums[bit, active_ids] += gradient**2
            weights[bit, active_ids] += (
                LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[bit, active_ids])
            )
    columns = {
        "weights": list(map(bytes, weights)),
        "right": list(map(bytes, correct_counts)),
    }
    return pa.table({"bit": np.arange(len(weights))} | columns)
