"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
Every n-gram in the training data is counted without pruning, so the filter grows with the corpus.
The filter is broadcast if its measured size is within the limit. Otherwise it stays sharded and the
lookup keys are shuffled to the shards, which produces the same scores.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    sum_lists,
    map_batches,
    map_groups,
    map_texts,
    mix_hash,
    find_run_offsets,
    iter_text_slices,
)
from hirelake.llm.corpus import doc_id_as_long, sanitize_text
from hirelake.llm.count_filter import (
    LEVEL_COUNTS,
    KEY_BATCH_SCHEMA,
    SHARD_SCHEMA,
    CountFilter,
    build_shard,
    is_unigram,
    unpack_key_batches,
    pack_key_batches,
)
from hirelake.llm.words import hash_words
from hirelake.runtime import materialize, new_scratch_path, write_table

TEXT_BYTES_PER_SHARD = 4 << 20
MAX_BUFFERED_KEYS = 3_000_000
MAX_BROADCAST_BYTES = 256 << 20
BLOCK_BYTES = 4 << 20
END = np.uint64(GOLDEN_RATIO_64 - 1)
START = np.uint64(0)
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing: a context with count c has weight ``trust * c / (c + patience)``.

    The remaining weight goes to the next shorter context, ending at add-one unigram frequencies.
    """

    trust: float = 0.6
    patience: float = 20.0


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as filter ``shards``; each row records ``order`` and ``width``."""

    shards: DataFrame

    @classmethod
    def train(
        cls, documents: DataFrame, order: int = 2, path: str | None = None
    ) -> "NgramModel":
        """Count the n-grams of every ``text`` up to ``order``, and write the filter to ``path``."""
        texts = documents.select(sanitize_text())
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        width = math.ceil(total_bytes / TEXT_BYTES_PER_SHARD)
        count_ngrams = partial(_compute_partial_counts, order=order, width=width)
        partial_counts = map_batches(
            texts, count_ngrams, f"{KEY_BATCH_SCHEMA}, counts binary"
        )
        shards = map_groups(
            partial_counts, ["shard"], _merge_partial_counts, SHARD_SCHEMA
        )
        shards = shards.withColumns({"order": F.lit(order), "width": F.lit(width)})
        return cls(
            write_table(shards, path or new_scratch_path(documents.sparkSession))
        )

    def score(
        self,
        documents: DataFrame,
        smoothing: Smoothing = Smoothing(),
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) per row.

        ``score`` is the log10 probability of the text under the model, and ``base_score`` is the
        same under exact add-one unigram frequencies. A null or empty text has only the end token.
        Duplicate rows and null ids are scored normally, empty input returns no rows, and a model
        trained on no texts scores every text as 0.
        """
        summary = self.shards.selectExpr(
            "max(order)",
            "max(width)",
            "sum(tokens)",
            "sum(length(words)) DIV 8",
            "sum(length(cells) + length(words) + length(counts))",
        ).first()
        order, width, n_tokens, vocab_size, n_bytes = (
            summary if summary[0] else (1, 1, 0, 0, 0)
        )
        scorer = _Scorer(order, n_tokens, vocab_size, smoothing)
        score_fn = (
            _score_with_broadcast if n_bytes <= broadcast_bytes else _score_with_shuffle
        )
        scores = score_fn(
            documents.select(doc_id_as_long(), sanitize_text()),
            self.shards,
            width,
            scorer,
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys ending at each token for n up to ``order``, and the text offsets."""
    word_hashes, offsets = hash_words(texts)
    keys = [np.insert(word_hashes & ~np.uint64(1), offsets[1:], END)]
    offsets = offsets + np.arange(len(offsets))
    for _ in range(1, order):
        keys.append(
            mix_hash(mix_hash(_lag_values(keys[-1], offsets, START)) ^ keys[0])
            | np.uint64(1)
        )
    return np.stack(keys), offsets


def _lag_values(values: np.ndarray, offsets: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _compute_partial_counts(batches: Batches, order: int, width: int) -> Batches:
    """Pre-aggregate counts map-side, so even the most frequent n-gram is shuffled once per flush."""

    def flush(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(key_arrays)
        key_arrays.clear()
        keys.sort()
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(np.uint32)
        key_batches, offsets = pack_key_batches(keys, width)
        return pa.record_batch(
            key_batches | {"counts": to_binary_array(counts, offsets)}
        )

    buffer = []
    for rows in iter_text_slices(batches):
        buffer.append(_compute_ngram_keys(rows["text"], order)[0].ravel())
        if sum(map(len, buffer)) >= MAX_BUFFERED_KEYS:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    keys, inverse = np.unique(unpack_key_batches(tallies)[0], return_inverse=True)
    counts = np.bincount(
        inverse, from_binary_array(tallies["counts"], np.uint32)
    ).astype(np.int64)
    shard = {"shard": tallies["shard"][0].as_py()}
    return pa.Table.from_pylist([shard | build_shard(keys, counts)])


@dataclass(frozen=True)
class _Scorer:
    """Computes the scores of a batch of texts from filter lookup results."""

    order: int
    tokens: int
    distinct: int
    smoothing: Smoothing

    def questions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted unique keys, each n-gram's index into them, and the text offsets."""
        keys, offsets = _compute_ngram_keys(texts, self.order)
        unique_keys, indices = np.unique(keys.ravel(), return_inverse=True)
        return unique_keys, indices.reshape(keys.shape), offsets

    def scores(
        self, lookup: tuple, levels: np.ndarray, word_counts: np.ndarray
    ) -> dict:
        unique_keys, indices, offsets = lookup
        exact_counts = word_counts[
            lengths_to_offsets(is_unigram(unique_keys))[indices[0]]
        ]
        denominator = self.tokens + self.distinct + 1

        counts = LEVEL_COUNTS[levels[indices[0]]]
        n_train_texts = counts[-1]
        probability = (counts + 1) / denominator
        for ngram_indices in indices[1:]:
            context_counts = _lag_values(counts, offsets, n_train_texts)
            # Cap each count at its prefix and suffix counts, which corrects most false positives.
            counts = np.minimum(
                LEVEL_COUNTS[levels[ngram_indices]], np.minimum(counts, context_counts)
            )
            count_weight = self.smoothing.trust / (
                context_counts + self.smoothing.patience
            )
            probability = (
                count_weight * counts
                + (1 - count_weight * context_counts) * probability
            )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": sum_lists(np.sign(exact_counts), offsets),
            "train_tokens": np.full(len(offsets) - 1, self.tokens),
            "base_score": sum_lists(
                np.log10((exact_counts + 1) / denominator), offsets
            ),
            "score": sum_lists(np.log10(np.minimum(probability, 1)), offsets),
        }


def _score_with_broadcast(
    texts: DataFrame, shards: DataFrame, width: int, scorer: _Scorer
) -> DataFrame:
    """Broadcast the filter and score the texts map-side."""
    sizes = np.zeros((width, 2), np.int64)
    sizes_df = shards.selectExpr("shard", "length(cells) DIV 8", "length(words) DIV 8")
    for shard, *size in sizes_df.collect():
        sizes[shard] = size
    merged_filter = CountFilter.join(shards.toLocalIterator(), sizes)
    filter_bc = texts.sparkSession.sparkContext.broadcast(merged_filter)

    def score_batch(rows: pa.RecordBatch) -> dict:
        lookup = scorer.questions(rows["text"])
        results = filter_bc.value.levels(lookup[0]), filter_bc.value.word_counts(
            lookup[0]
        )
        return {"doc_id": rows["doc_id"]} | scorer.scores(lookup, *results)

    return map_texts(texts, score_batch, SCORE_SCHEMA)


def _score_with_shuffle(
    texts: DataFrame, shards: DataFrame, width: int, scorer: _Scorer
) -> DataFrame:
    """Shuffle each text block's distinct keys to their shards and join the lookup results back."""

    def build_block(rows: pa.RecordBatch) -> dict:
        return {"content": [_compress_batch(rows)]}

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, content in zip(batch["block"].to_numpy(), batch["content"]):
                key_batches, offsets = pack_key_batches(
                    scorer.questions(_decompress_batch(content)["text"])[0], width
                )
                yield pa.record_batch(
                    key_batches | {"block": np.full(len(offsets) - 1, block_id)}
                )

    def score_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for content, block_results in zip(batch["content"], batch["answers"]):
                rows = _decompress_batch(content)
                levels = from_binary_array(
                    block_results.values.field("levels"), np.uint8
                )
                counts = from_binary_array(
                    block_results.values.field("counts"), np.int64
                )
                scores = scorer.scores(scorer.questions(rows["text"]), levels, counts)
                yield pa.record_batch({"doc_id": rows["doc_id"]} | scores)

    blocks = map_texts(texts, build_block, "content binary", BLOCK_BYTES)
    # Materialize the block ids before anything reads them, so a task retry cannot change them.
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    requests = map_batches(blocks, build_requests, f"{KEY_BATCH_SCHEMA}, block long")
    combined = shards.select("shard", "cells", "words", "counts").unionByName(
        requests, True
    )
    combined = combined.repartition("shard").sortWithinPartitions(
        "shard", F.asc_nulls_first("block")
    )
    results = map_batches(
        combined,
        _lookup_shard_keys,
        "block long, shard long, levels binary, counts binary",
    )
    sorted_results = F.sort_array(F.collect_list(F.struct("shard", "levels", "counts")))
    joined = blocks.join(
        results.groupBy("block").agg(sorted_results.alias("answers")), "block"
    )
    return map_batches(joined, score_blocks, SCORE_SCHEMA)


def _compress_batch(rows: pa.RecordBatch) -> bytes:
    """Serialize with zstd. Blocks are stored and shuffled, so extra compression pays off."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _decompress_batch(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()


def _lookup_shard_keys(batches: Batches) -> Batches:
    """Look up keys in their shards. Each shard's filter row must precede its lookup requests."""
    filter_cache = {}
    for batch in batches:
        for start, end in pairwise(find_run_offsets(batch["shard"].to_numpy())):
            rows, shard = batch[start:end], batch["shard"][start].as_py()
            if rows["cells"][0].is_valid:
                buffers = (
                    rows[name][0].as_py() for name in ("cells", "words", "counts")
                )
                filter_cache, rows = {shard: CountFilter.of_shard(*buffers)}, rows[1:]
            shard_filter = filter_cache.get(shard) or CountFilter.of_shard()
            keys, offsets = unpack_key_batches(rows)
            levels = to_binary_array(shard_filter.levels(keys), offsets)
            counts = to_binary_array(
                shard_filter.word_counts(keys),
                lengths_to_offsets(is_unigram(keys))[offsets],
            )
            id_columns = {"block": rows["block"], "shard": rows["shard"]}
            yield pa.record_batch(id_columns | {"levels": levels, "counts": counts})
