"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each
language's vectors are clustered so that different scripts and styles get separate centroids. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is too low.

Sampling noise puts short texts further from every centroid: with ``n`` distinct n-grams, the
squared tangent of the angle scales as ``scatter / n``. Fitting estimates this dispersion for each
language, so the rejection threshold is relative to the expected cosine for the text's length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.expressions import let_bind, make_struct, unique_column_name
from tieout.llm.folding import fold, build_case_folding_table

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 256 * 2**20
_MIN_TEXTS_PER_CENTROID = 20
_KMEANS_ITERATIONS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_VECTORS_SCHEMA = "language string, rank int, features array<int>, weights array<float>"
_NEAREST_CENTROID_TYPE = pa.struct(
    {"language": pa.string(), "cosine": pa.float64(), "n_grams": pa.int64()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters and rejection threshold for a language model.

    Centroids are fitted on at most ``sample_per_language`` distinct texts, sampled by hash.
    Document frequencies and expected cosines are computed from all labelled texts. A text is
    rejected if its cosine is below ``min_closeness`` times the expected cosine.
    """

    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    feature_bits: int = 16
    centroids_per_language: int = 4
    sample_per_language: int = 1000
    min_closeness: float = 0.3


class LanguageModel(NamedTuple):
    """A fitted model. ``centroids`` has one column per centroid, labelled by ``languages``."""

    settings: LanguageSettings
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatter: dict[str, float]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a model on the rows that have a label and whose text contains a letter.

    If no rows qualify, the model has no languages. Raises ``ValueError`` if there are so many
    labels that the model would exceed 256 MiB.
    """
    labelled_df = docs.select(
        F.col(label_col).cast("string").alias("language"),
        F.col(text_col).cast("string").alias("text"),
    ).where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_df = _sample_per_language(labelled_df, settings)
    idf = _inverse_document_frequencies(labelled_df, settings)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or _NgramCounter(settings)
            vectors = [counter.vector(text, idf) for text in batch["text"].to_pylist()]
            columns = dict(zip(("features", "weights"), map(list, zip(*vectors))))
            yield pa.record_batch(
                {"language": batch["language"], "rank": batch["rank"]} | columns
            )

    def fit_centroids(group: pa.Table) -> pa.Table:
        pdf = group.sort_by("rank").to_pandas()
        centroids = _spherical_k_means(
            list(zip(pdf["features"], pdf["weights"])), settings
        )
        language = pdf["language"][0]
        return pa.Table.from_pylist(
            [
                {"language": language, "centroid": centroid.tobytes()}
                for centroid in centroids.T
            ]
        )

    centroid_rows = sorted(
        sample_df.mapInArrow(vectorize, _VECTORS_SCHEMA)
        .groupBy("language")
        .applyInArrow(fit_centroids, "language string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    centroids = np.ascontiguousarray(centroids.reshape(len(centroid_rows), len(idf)).T)
    model = LanguageModel(
        settings, idf, centroids, [row.language for row in centroid_rows], scatter={}
    )
    return model._replace(scatter=_median_dispersion(labelled_df, model))


def predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str = "text"
) -> Column:
    """Return a struct of ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

    The prediction uses the full text and no other column. Rejected texts still report their
    nearest language, and ties go to the language that sorts first. A text that is null or has no
    letters is labelled ``und``, scores 0 and is rejected. A model with no languages labels all
    other texts ``und`` too, but does not reject them.
    """

    def build_prediction(nearest: Column) -> Column:
        language, cosine, n_grams = (
            nearest[name] for name in _NEAREST_CENTROID_TYPE.names
        )
        expected_cosine = (
            1 + F.try_divide(_lookup_by_language(model.scatter, language), n_grams)
        ) ** -0.5
        below_threshold = (
            cosine < model.settings.min_closeness * expected_cosine
        ).eqNullSafe(True)
        return make_struct(
            lang_pred=F.coalesce(language, F.lit(UNDETERMINED)),
            score=cosine,
            rejected=below_threshold | (n_grams == 0),
        )

    return let_bind(_nearest_centroid(spark, model, text_col), build_prediction)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the fields of ``predict_language`` as columns, replacing any with the same names."""
    prediction_col = unique_column_name(docs, "verdict")
    fields = {
        name: F.col(prediction_col)[name] for name in ("lang_pred", "score", "rejected")
    }
    predicted_df = docs.withColumn(
        prediction_col, predict_language(docs.sparkSession, model, text_col)
    )
    return predicted_df.withColumns(fields).drop(prediction_col)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Filter out rows whose text the model rejects, leaving the other rows unchanged."""
    return docs.where(~predict_language(docs.sparkSession, model, text_col)["rejected"])


class _NgramCounter:
    """Counts the hashed character n-grams of case-folded text, including spaces around words."""

    def __init__(self, settings: LanguageSettings) -> None:
        self._settings = settings
        self._table = build_case_folding_table(keep_digits=False)

    def features(self, text: str) -> np.ndarray:
        code_points = fold(text, self._table)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for size in range(1, max(self._settings.ngram_sizes) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size in self._settings.ngram_sizes:
                ngram_hashes.append(hashes)
        return (
            np.concatenate(ngram_hashes) >> (32 - self._settings.feature_bits)
        ).view(np.int32)

    def vector(self, text: str, idf: np.ndarray) -> SparseVector:
        """Return features and L2-normalized weights. Square-root TF dampens frequent n-grams."""
        features, counts = np.unique(self.features(text), return_counts=True)
        weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
        return features, weights / np.sqrt(weights @ weights)


def _nearest_centroid(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    """Return the nearest centroid's ``language`` and ``cosine``, and the distinct n-gram count."""
    settings = model.settings
    languages = model.languages
    model_broadcast = spark.sparkContext.broadcast((model.idf, model.centroids))

    def find_nearest(
        text: str | None, counter: _NgramCounter
    ) -> tuple[str | None, float, int]:
        if not any(map(str.isalpha, text or "")):
            return None, 0.0, 0
        idf, centroids = model_broadcast.value
        features, weights = counter.vector(text, idf)
        if not languages:
            return None, 0.0, len(features)
        cosines = weights @ centroids.take(features, axis=0)
        return (
            languages[cosines.argmax()],
            min(float(cosines.max()), 1.0),
            len(features),
        )

    @F.arrow_udf("language string, cosine double, n_grams long")
    def nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or _NgramCounter(settings)
            yield pa.array(
                [find_nearest(text.as_py(), counter) for text in texts],
                _NEAREST_CENTROID_TYPE,
            )

    return nearest_centroid(F.col(text_col).cast("string"))


def _median_dispersion(
    labelled_df: DataFrame, model: LanguageModel
) -> dict[str, float]:
    """Compute each language's median dispersion over the distinct texts nearest to it.

    Values are rounded to about 1%, so the exact median needs at most a few thousand counters.
    """
    nearest = _nearest_centroid(labelled_df.sparkSession, model, "text").alias(
        "nearest"
    )
    dispersion = F.col("n_grams") * (F.greatest("cosine", F.lit(1e-6)) ** -2 - 1)
    medians_df = (
        labelled_df.select(F.xxhash64("text").alias("digest"), nearest)
        .select("digest", "nearest.*")
        .select("digest", "language", F.round(F.log1p(dispersion), 2).alias("level"))
        .distinct()
        .groupBy("language")
        .agg(F.expm1(F.median("level")))
    )
    return dict(medians_df.collect())


def _lookup_by_language(mapping: Mapping[str, float], language: Column) -> Column:
    keys = F.lit(list(mapping)).cast("array<string>")
    return F.map_from_arrays(keys, F.lit(list(mapping.values())).cast("array<double>"))[
        language
    ]


def _inverse_document_frequencies(
    labelled_df: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute smoothed IDF. Pre-aggregation shuffles at most one row per feature and partition."""
    n_features = 2**settings.feature_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter(settings)
        # The last element holds the total number of texts.
        counts = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch["text"]:
                counts[counter.features(text.as_py()).astype(np.intp)] += 1
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"feature": nonzero, "n_texts": counts[nonzero]})

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_partition, "feature long, n_texts long"
    )
    counts = np.zeros(n_features + 1)
    for feature, n_texts in (
        partial_counts_df.groupBy("feature").sum("n_texts").collect()
    ):
        counts[feature] = n_texts
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, settings: LanguageSettings
) -> DataFrame:
    """Sample each language's distinct texts with the lowest hashes, numbered by ``rank``.

    Texts are pre-filtered to about twice the sample size before they are shuffled.
    """
    bytes_per_language = 4 * 2**settings.feature_bits * settings.centroids_per_language
    max_languages = _MAX_MODEL_BYTES // bytes_per_language
    digest = F.xxhash64("text")
    counts_df = labelled_df.groupBy("language").agg(F.approx_count_distinct(digest))
    language_counts = counts_df.head(max_languages + 1)
    if len(language_counts) > max_languages:
        raise ValueError(f"these settings allow for at most {max_languages} languages")
    n_texts = _lookup_by_language(dict(language_counts), F.col("language"))
    uniform_hash = F.shiftrightunsigned(digest, 11) / 2**53
    return (
        labelled_df.where(
            uniform_hash * n_texts < 2 * settings.sample_per_language + 30
        )
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("language").orderBy(uniform_hash)),
        )
        .where(F.col("rank") <= settings.sample_per_language)
    )


def _cosine_similarities(
    vectors: list[SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _spherical_k_means(
    vectors: list[SparseVector], settings: LanguageSettings
) -> np.ndarray:
    """Return unit-norm centroids as columns. Very small clusters are dropped as outliers."""
    max_clusters = max(1, len(vectors) // _MIN_TEXTS_PER_CENTROID)
    n_clusters = min(max_clusters, settings.centroids_per_language)
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, 2**settings.feature_bits), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster][features] += weights
        sums = sums[
            np.bincount(assignments, minlength=n_clusters)
            >= len(vectors) / (4 * n_clusters)
        ]
        centroids = np.ascontiguousarray(
            (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
        )
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
    return centroids
