"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector of hashed byte n-grams. Each language has several
centroids, fitted with spherical k-means, because it may be written in several scripts or styles.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.corpus import DOCUMENT_KEY, bulk_settings, document_key, text_column

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Upper bound on learned distance thresholds, and the default for languages with too few examples to fit one.
MAX_DISTANCE = 0.85

_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
# Masks selecting the first two, three and four bytes of a little-endian word.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], dtype=np.uint32)
_FIBONACCI_MULTIPLIER = 2_654_435_761
_ONLY_LETTERS = bytes(
    value if value > 0x7F or chr(value).isalpha() else ord(" ") for value in range(256)
)
_HASHED_AT_ONCE = 1 << 20
# Total weight per language, split across its documents. Integer weights keep sums independent of order.
_LANGUAGE_WEIGHT = 1 << 50
_RAREST_SHARE = 0.01
_TELLING_FEATURES = 150
_KMEANS_PASSES = 15
# A language's threshold is a quantile of its examples' distances, which is robust to some noisy or
# mislabelled rows, plus a margin given as a fraction of the remaining distance to 1.
_LIMIT_QUANTILE, _LIMIT_MARGIN = 0.9, 1 / 3
_EXAMPLES_FOR_A_LIMIT = 20
_PREDICTION = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "distance": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf`` weights, plus a ``centroids`` column and distance threshold per entry in ``languages``."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    max_distances: list[float]

    def predict(
        self, column: str = "text", max_distance: float | None = None
    ) -> Column:
        """Return a struct of the nearest centroid's ``lang``, cosine ``score``, ``distance`` and a ``rejected`` flag.

        Short texts have too few n-grams for a high cosine similarity with any language, so ``distance`` is
        the relative shortfall from the maximum cosine achievable with that many n-grams. A text is rejected
        if this exceeds ``max_distance``, which defaults to the nearest language's learned threshold. Below
        about ten words the threshold relaxes towards 1, since those few words may be rare. Rejected texts
        still report their nearest language, with ties broken by name.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. A model with no
        languages labels all other texts ``und`` too, but does not reject them. Texts are never truncated,
        and each prediction depends only on its own text.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
            rows = (
                (
                    self._judged(text.as_py(), max_distance)
                    if is_valid
                    else (UNDETERMINED, 0.0, 1.0, True)
                )
                for text, is_valid in zip(texts, has_letter)
            )
            return pa.array(rows, _PREDICTION)

        return F.arrow_udf(
            predict_batch,
            "lang STRING, score DOUBLE, distance DOUBLE, rejected BOOLEAN",
        )(text_column(column))

    @cached_property
    def _best_cosines(self) -> np.ndarray:
        return _best_cosines(self.centroids)

    def _judged(
        self, text: str, max_distance: float | None
    ) -> tuple[str, float, float, bool]:
        if not self.languages:
            return UNDETERMINED, 0.0, 1.0, False
        features, weights = tfidf_vector(text, self.idf)
        nearest, cosine, distance = _nearest_centroid(
            features, weights, self.centroids, self._best_cosines
        )
        if max_distance is None:
            max_distance = self.max_distances[nearest]
        threshold = 1 - (1 - max_distance) * min(1.0, len(features) / _TELLING_FEATURES)
        return self.languages[nearest], cosine, distance, distance > threshold


def _best_cosines(centroids: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``n - 1`` holds each centroid's maximum cosine with any vector of ``n`` features."""
    return np.sqrt(np.cumsum(np.sort(centroids**2, axis=0)[::-1], axis=0))


def _nearest_centroid(
    features: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    best_cosines: np.ndarray,
) -> tuple[int, float, float]:
    """Return the index, cosine similarity and distance of the centroid nearest to a unit vector."""
    cosines = np.einsum("f,fc->c", weights, centroids.take(features, axis=0))
    nearest = cosines.argmax()
    distance = max(
        0.0, 1 - float(cosines[nearest] / best_cosines[len(features) - 1, nearest])
    )
    return nearest, min(1.0, float(cosines[nearest])), distance


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and counts, ignoring case, ASCII digits and ASCII punctuation."""
    counts = np.zeros(_FEATURES, dtype=np.uint32)
    for hashes in _hashed_ngrams(text):
        np.add.at(counts, hashes, np.uint32(1))
    features = np.flatnonzero(counts > 0)
    return features, counts.take(features)


def _hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes in one or more batches, padding with one space before each word and three after the last."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_ONLY_LETTERS), np.uint8
    )
    is_letter = text_bytes != ord(" ")
    padded = b" " + text_bytes[1:][is_letter[1:] | is_letter[:-1]].tobytes() + b"  "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    for start in range(0, max(1, len(windows)), _HASHED_AT_ONCE):
        ngrams = windows[start : start + _HASHED_AT_ONCE].copy() & _NGRAM_MASKS
        yield (ngrams.ravel() * _FIBONACCI_MULTIPLIER >> (32 - _FEATURE_BITS)).astype(
            np.intp
        )


def tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and their L2-normalised TF-IDF weights."""
    features, counts = ngram_counts(text)
    weights = counts * idf.take(features)
    return features, (weights / np.sqrt(np.square(weights).sum())).astype(np.float32)


def fit_language_model(
    labelled_df: DataFrame, max_centroids: int = 4, examples_per_language: int = 1_000
) -> LanguageModel:
    """Fit up to ``max_centroids`` centroids per ``lang`` on the ``text`` of the labelled rows.

    Document frequencies are computed over all labelled rows with languages weighted equally, so that
    n-grams from a rare language do not dominate a mixed-language text. Centroids are fitted on at most
    ``examples_per_language`` documents, sampled by a hash of id and text. The same sample is used to
    fit each language's distance threshold.

    Rows with a null ``lang`` or no letters are skipped; if no rows remain, the model has no languages.
    Duplicate rows count as one example. Other columns are ignored.
    """
    examples_df = labelled_df.select(
        *document_key(), F.col("lang").cast("string"), text_column()
    )
    examples_df = examples_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    with bulk_settings(labelled_df):
        doc_counts = dict(
            examples_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang names more than {MAX_LANGUAGES} languages"
            )
        idf = _inverse_document_frequencies(examples_df, doc_counts)
        fitted = _fit_centroids(
            _sample_per_language(examples_df, doc_counts, examples_per_language),
            idf,
            max_centroids,
        )
    matrix = pc.list_flatten(fitted["centroid"]).to_numpy().reshape(-1, _FEATURES)
    return LanguageModel(
        fitted["lang"].to_pylist(),
        idf,
        np.ascontiguousarray(matrix.T),
        fitted["limit"].to_pylist(),
    )


def _inverse_document_frequencies(
    examples_df: DataFrame, doc_counts: Mapping[str, int]
) -> np.ndarray:
    def sum_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_FEATURES, dtype=np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                # Fancy indexing adds the weight once per feature, even if the index has duplicates.
                totals[reduce(np.union1d, _hashed_ngrams(text.as_py()))] += (
                    _LANGUAGE_WEIGHT // doc_counts[lang]
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "weight": totals[totals > 0]}
        )

    weights_df = examples_df.select("lang", "text").mapInArrow(
        sum_partition_weights, "feature LONG, weight LONG"
    )
    totals = (
        weights_df.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["weight"].to_numpy() / (
        _LANGUAGE_WEIGHT * len(doc_counts)
    )
    return 1 + np.log((1 + _RAREST_SHARE) / (doc_freqs + _RAREST_SHARE))


def _sample_per_language(
    examples_df: DataFrame, doc_counts: Mapping[str, int], max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents per language, prefiltering to about twice that before the shuffle."""
    sample_key = (
        F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(_LANGUAGE_WEIGHT)) / _LANGUAGE_WEIGHT
    )
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in doc_counts.items()
            for value in (lang, 2 * max_docs / count)
        )
    )
    return (
        examples_df.filter(
            sample_key < fractions.cast("MAP<STRING, DOUBLE>")[F.col("lang")]
        )
        .dropDuplicates(["lang", *DOCUMENT_KEY])
        .withColumn(
            "number",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(sample_key, *DOCUMENT_KEY)
            ),
        )
        .filter(F.col("number") <= max_docs)
    )


def _fit_centroids(sample_df: DataFrame, idf: np.ndarray, n_clusters: int) -> pa.Table:
    """Return the sorted ``centroid`` rows for each ``lang``, with its distance threshold in ``limit``."""

    def fit_language(table: pa.Table) -> pa.Table:
        texts = table.sort_by("number")["text"].to_pylist()
        vectors = [tfidf_vector(text, idf) for text in texts]
        centroids = _spherical_kmeans(vectors, n_clusters)
        indices = np.arange(len(centroids))
        columns = {
            "lang": table["lang"].take(indices),
            "number": indices,
            "centroid": list(centroids),
        }
        return pa.table(
            columns
            | {
                "limit": np.full(
                    len(indices),
                    _fit_distance_threshold(texts, vectors, idf, n_clusters),
                )
            }
        )

    schema = "lang STRING, number LONG, centroid ARRAY<FLOAT>, limit DOUBLE"
    centroids_df = sample_df.groupBy("lang").applyInArrow(fit_language, schema)
    return centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )


def _fit_distance_threshold(
    texts: list[str],
    vectors: list[tuple[np.ndarray, np.ndarray]],
    idf: np.ndarray,
    n_clusters: int,
) -> float:
    """Estimate a language's distance threshold from its examples.

    Short texts have the largest distances, so each example is truncated to the shortest length at which
    the full threshold applies. Two-fold cross-validation approximates the distances of unseen texts.
    """
    informative_indices = [
        i
        for i, (features, _) in enumerate(vectors)
        if len(features) >= _TELLING_FEATURES
    ]
    if len(informative_indices) < _EXAMPLES_FOR_A_LIMIT:
        return MAX_DISTANCE
    distances = []
    for fold in (0, 1):
        centroids = np.ascontiguousarray(
            _spherical_kmeans(vectors[fold::2], n_clusters).T
        )
        best_cosines = _best_cosines(centroids)
        prefixes = (
            _shortest_informative_prefix(texts[i])
            for i in informative_indices
            if i % 2 != fold
        )
        distances += [
            _nearest_centroid(*tfidf_vector(text, idf), centroids, best_cosines)[2]
            for text in prefixes
        ]
    quantile = float(np.quantile(distances, _LIMIT_QUANTILE))
    return min(MAX_DISTANCE, quantile + _LIMIT_MARGIN * (1 - quantile))


def _shortest_informative_prefix(text: str) -> str:
    """Return approximately the shortest prefix with at least ``_TELLING_FEATURES`` distinct features."""
    size = 16
    while size < len(text) and len(ngram_counts(text[:size])[0]) < _TELLING_FEATURES:
        size += size // 8
    return text[:size]


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], n_clusters: int
) -> np.ndarray:
    """Cluster sparse unit vectors and return unit-length centroids.

    Clusters start as equal-sized buckets ranked by similarity to the overall mean. A cluster that shrinks below
    a fifth of that size is dropped, as a few mislabelled texts could otherwise capture another language.
    """

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        sums = np.zeros((n_clusters, _FEATURES), dtype=np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[
            5 * n_clusters * np.bincount(assignments, minlength=n_clusters)
            >= len(vectors)
        ]
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)

    def compute_cosines(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                (centroids.take(features, axis=1) * weights).sum(axis=1)
                for features, weights in vectors
            ]
        )

    similarity_to_mean = compute_cosines(
        compute_centroids(np.zeros(len(vectors), dtype=int))
    )[:, 0]
    assignments = (
        similarity_to_mean.argsort(stable=True).argsort() * n_clusters // len(vectors)
    )
    for _ in range(_KMEANS_PASSES):
        assignments, prev_assignments = (
            compute_cosines(compute_centroids(assignments)).argmax(axis=1),
            assignments,
        )
        if (assignments == prev_assignments).all():
            break
    return compute_centroids(assignments)
