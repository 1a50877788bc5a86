"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Implements the model of Wang and Manning (2012) with a logistic loss. Features are binary indicators for hashed
n-grams of lowercased, space-padded words. Spark computes per-class counts for feature selection; the weights
are then fitted on a single bounded bit matrix. Scoring reads each full text once and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestore.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_bytes,
)
from candlestore.llm.logistic import fit_logistic, sigmoid
from candlestore.llm.steps import (
    sample_by_hash,
    named,
    checkpoint_step,
    sanitize_text,
    text_udf,
)

NGRAM_SIZES = range(3, 11)
FEATURE_BITS = 40
THRESHOLD = 0.3
_SIEVE_SIZE = 2**18
# Number of distinct features a task buffers before flushing its partial counts.
_MAX_BUFFERED_FEATURES = 750_000


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in ascending order, with their log-count ratios and fitted weights."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Texts with no known features use the intercept alone."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features = _extract_text_features(texts, self.features)
            terms = (self.ratios * self.weights)[
                np.searchsorted(self.features, features)
            ]
            return pa.array(
                sigmoid(self.intercept + np.bincount(rows, terms, len(texts)))
            )

        return text_udf(score_batch, "double", 2**21)(text)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 2_048,
    min_evidence: float = 12.0,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train the classifier on at most `max_rows` labelled documents, sampled by id hash.

    Selects the top `max_features` features by G statistic against the label, subject to a minimum of
    `min_evidence`. The design matrix holds `max_rows` times `max_features` bits. `penalty` is the L2 weight.

    Labels other than 0 and 1, null ids and labels without a document are ignored. Conflicting labels resolve to 1,
    rows are deduplicated, and null text is treated as empty. With no labels or only one class, the model has no
    features and predicts clean for every text, unless that class is toxic.
    """
    labelled = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(named(id_col).alias("id")), "id", "left_semi")
    )
    texts = docs.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    examples = checkpoint_step(
        texts.join(
            F.broadcast(sample_by_hash(labelled, "id", max_rows)), "id"
        ).distinct()
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    if not (n_clean and n_toxic):
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0),
            np.log((n_toxic + 0.1) / (n_clean + 0.9)),
        )

    features, ratios = _select_features(
        examples, n_clean, n_toxic, max_features, min_evidence
    )
    rows, columns, targets = _build_design_matrix(examples, features, max_rows)
    weights, intercept = fit_logistic(rows, columns, ratios, targets, penalty)
    return ToxicityModel(features, ratios, weights, intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or overwrite the `score` and `predicted` columns. Null text is treated as empty."""
    scored = docs.withColumn("score", model.score(sanitize_text(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(sanitize_text(text_col)) < threshold)


def _select_features(
    examples: DataFrame,
    n_clean: int,
    n_toxic: int,
    max_features: int,
    min_evidence: float,
):
    """Return the top features by G statistic and their toxic-to-clean log-count ratios."""

    def entropy(*counts: str) -> str:
        total = " + ".join(counts)
        return (
            "("
            + " + ".join(
                f"if({n} > 0, ({n}) * ln(({total}) / ({n})), 0)" for n in counts
            )
            + ")"
        )

    conditional_entropy = f"{entropy('clean', 'toxic')} + {entropy(f'{n_clean} - clean', f'{n_toxic} - toxic')}"
    top_features = (
        examples.select("text", "label")
        .mapInArrow(_count_by_class, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            F.expr(
                f"2 * ({entropy(str(n_clean), str(n_toxic))} - ({conditional_entropy}))"
            ),
        )
        .filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .select("feature", "clean", "toxic")
    )
    features, clean_counts, toxic_counts = (
        np.array(sorted(top_features.collect()), np.int64).reshape(-1, 3).T
    )
    return features, np.log((toxic_counts + 0.5) / (n_toxic + 1)) - np.log(
        (clean_counts + 0.5) / (n_clean + 1)
    )


def _count_by_class(batches):
    """Yield per-class document counts for each feature, pre-aggregated within the task up to the buffer limit."""
    partial_counts = []
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], 2**18):
            rows, features = _extract_text_features(batch["text"][chunk])
            packed = np.sort(2 * features + batch["label"][chunk].to_numpy()[rows])
            partial_counts.append(
                _sum_counts_by_feature(np.stack([packed >> 1, ~packed & 1, packed & 1]))
            )
            if (
                sum(counts.shape[1] for counts in partial_counts[1:])
                > _MAX_BUFFERED_FEATURES // 4
            ):
                partial_counts = [_merge_counts(partial_counts)]
            if partial_counts[0].shape[1] > _MAX_BUFFERED_FEATURES:
                yield pa.record_batch(
                    list(partial_counts.pop(0)), ["feature", "clean", "toxic"]
                )
    if partial_counts:
        yield pa.record_batch(
            list(_merge_counts(partial_counts)), ["feature", "clean", "toxic"]
        )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    combined = np.hstack(partial_counts)
    return _sum_counts_by_feature(
        combined.take(np.argsort(combined[0], kind="stable"), axis=1)
    )


def _sum_counts_by_feature(matrix: np.ndarray) -> np.ndarray:
    """Aggregate (feature, clean count, toxic count) columns into one per feature. Input must be sorted by feature."""
    offsets = run_offsets(matrix[0])
    return np.stack(
        [
            matrix[0, offsets[:-1]],
            *(np.diff(lengths_to_offsets(counts)[offsets]) for counts in matrix[1:]),
        ]
    )


def _build_design_matrix(examples: DataFrame, features: np.ndarray, max_rows: int):
    """Return the row and column indices of the design matrix's non-zero entries, along with the labels."""
    row_bytes = len(features) // 8 + 1

    def encode_bitmaps(texts: pa.Array) -> pa.Array:
        rows, matched_features = _extract_text_features(texts, features)
        present = np.zeros((len(texts), 8 * row_bytes), dtype=bool)
        present[rows, np.searchsorted(features, matched_features)] = True
        return to_binary_array(
            np.packbits(present), row_bytes * np.arange(len(texts) + 1)
        )

    encoded = examples.select(
        "id", "label", text_udf(encode_bitmaps, "binary")("text").alias("bits")
    )
    table = encoded.orderBy(F.xxhash64("id"), "bits").limit(max_rows).toArrow()
    bits, _ = flatten_bytes(table["bits"].combine_chunks())
    rows, columns = np.nonzero(np.unpackbits(bits).reshape(len(table), -1))
    return rows, columns, table["label"].to_numpy()


def _extract_text_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature hash) pairs. Each distinct word's n-grams are hashed only once."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    word_indices, features = _hash_word_ngrams(encoded.dictionary, vocabulary)
    counts = np.bincount(word_indices, minlength=len(encoded.dictionary))
    codes = encoded.indices.to_numpy()
    has_features = counts[codes] > 0
    row_word_pairs = _distinct(
        pc.list_parent_indices(words).to_numpy()[has_features] << 32
        | codes[has_features]
    )
    rows = row_word_pairs >> 32
    codes = row_word_pairs & (2**32 - 1)
    features = features[concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])]
    row_feature_pairs = _distinct(
        np.repeat(rows << FEATURE_BITS, counts[codes]) | features
    )
    return row_feature_pairs >> FEATURE_BITS, row_feature_pairs & (2**FEATURE_BITS - 1)


def _hash_word_ngrams(
    words: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram, ordered by word index. Punctuation is treated as a space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    characters = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(characters, minlength=1))
    char_map = np.full(characters.max(initial=0) + 1, ord(" "), np.uint64)
    alnum_codes = [code for code in alphabet if chr(code).isalnum()]
    char_map[alnum_codes] = alnum_codes
    characters = mix_hashes(char_map)[characters]
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    prefilter = np.full(_SIEVE_SIZE, vocabulary is None)
    if vocabulary is not None:
        prefilter[vocabulary & (_SIEVE_SIZE - 1)] = True

    hashes = np.zeros(len(characters) + 1, np.uint64)
    matches = []
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + characters[size - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        if size in NGRAM_SIZES:
            features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            starts = np.flatnonzero(
                prefilter[features & (_SIEVE_SIZE - 1)]
                & (word_indices[: len(hashes)] == word_indices[size - 1 :])
            )
            starts = (
                starts
                if vocabulary is None
                else starts[np.isin(features[starts], vocabulary)]
            )
            matches.append((word_indices[starts], features[starts]))
    word_indices, features = map(np.concatenate, zip(*matches))
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], features[order]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_offsets(values)[:-1]]
