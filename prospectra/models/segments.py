"""Market segmentation: cluster offerings into tiers by their recent admission scores."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from prospectra.functions.expressions import with_pushdown_barrier
from prospectra.functions.scores import number, is_valid_score_text
from prospectra.layout import STANDARD_RULES
from prospectra.session import checkpoint

PROFILE_YEARS = 5

_SEED = 1

# K-means converges once no centroid moves by more than this many score points.
_TOLERANCE = 0.5


def cluster_offerings_by_score(
    offerings: DataFrame, k: int = 5, final_year: int = STANDARD_RULES.years[-1]
) -> DataFrame:
    """Return each offering's tier and its distance from the tier's centroid.

    Only offerings with a valid score in each of the five years up to ``final_year`` are included. Tiers are k-means
    clusters, numbered from the least selective. There are ``k`` tiers unless there are fewer distinct score profiles.
    """
    years = F.lit(
        [str(year + 1) for year in range(final_year - PROFILE_YEARS, final_year)]
    )
    score_texts = with_pushdown_barrier(
        F.transform(years, lambda year: F.try_element_at("score_history", year))
    ).alias("texts")
    valid_df = offerings.select("record_id", score_texts).filter(
        F.forall("texts", lambda text: is_valid_score_text(text))
    )
    profiles = checkpoint(
        valid_df.select("record_id", F.transform("texts", number).alias("profile"))
    )

    centroids = _fit_centroids(profiles, k)
    clusters = _summarize_clusters(profiles, centroids)
    # K-means can leave clusters empty. Reseed each one with the profile farthest from its centroid.
    while (
        0 < len(clusters) < k
        and (farthest := max(cluster.farthest for cluster in clusters)).distance > 0
    ):
        centroids = [centroids[cluster.centre] for cluster in clusters] + [
            farthest.profile
        ]
        clusters = _summarize_clusters(profiles, centroids)

    tier = F.lit(None).cast("struct<segment: int, distance: double>")
    for segment, cluster in enumerate(
        sorted(clusters, key=lambda row: (sum(row.mean), row.mean)), 1
    ):
        tier_struct = F.struct(
            F.lit(segment).alias("segment"),
            F.sqrt(_squared_distance(cluster.mean)).alias("distance"),
        )
        tier = F.when(F.col("centre") == cluster.centre, tier_struct).otherwise(tier)
    mean_score = F.expr(
        "aggregate(profile, 0D, (total, score) -> total + score) / size(profile) AS mean_score"
    )
    return (
        _assign_clusters(profiles, centroids)
        .withColumn("tier", tier)
        .select("record_id", mean_score, "tier.*")
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids on deduplicated, weighted profiles, since Spark's k-means needs ``k`` distinct initial points."""
    weighted_df = checkpoint(profiles.groupBy("profile").count())
    if len(sample_rows := weighted_df.take(k + 1)) <= k:
        return [row.profile for row in sample_rows] or [[0.0] * PROFILE_YEARS]
    k_means = KMeans(
        k=k, initMode="random", seed=_SEED, tol=_TOLERANCE, weightCol="count"
    )
    model = k_means.fit(weighted_df.withColumn("features", array_to_vector("profile")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as ``centre`` and the squared ``distance`` to it."""
    distances = (
        F.struct(
            _squared_distance(centroid).alias("distance"), F.lit(i).alias("centre")
        )
        for i, centroid in enumerate(centroids)
    )
    return profiles.withColumn("nearest", F.array_min(F.array(*distances))).select(
        "record_id", "profile", "nearest.*"
    )


def _summarize_clusters(profiles: DataFrame, centroids: list[list[float]]) -> list[Row]:
    """Collect one row per non-empty cluster, with its ``mean`` profile and ``farthest`` member."""
    mean_profile = F.array(*(F.avg(F.col("profile")[i]) for i in range(PROFILE_YEARS)))
    by_cluster = _assign_clusters(profiles, centroids).groupBy("centre")
    return sorted(
        by_cluster.agg(
            mean_profile.alias("mean"),
            F.max(F.struct("distance", "profile")).alias("farthest"),
        ).collect()
    )


def _squared_distance(centroid: list[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow(profile[{i}] - {score!r}D, 2)" for i, score in enumerate(centroid)
        )
    )
