"""K-means clustering of tenant and country price profiles into tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.operators.records import explode_country_records, with_floor_prices
from floorwright.plans.floor_update import build_latest_run
from floorwright.schemas import PRICE_COLUMNS
from floorwright.sinks.tables import store
from floorwright.workspace import materialize, new_shared_path

DEFAULT_NUM_TIERS = 8

_SEED = 7
_MAX_ITERATIONS = 50
_CENTRE_TOLERANCE = 0.02
_MAX_MISPLACED = 0.05
_MAX_CHECKS = 100


def price_tier_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tiers: int = DEFAULT_NUM_TIERS,
) -> DataFrame:
    """Cluster the records in all tenants' latest files into price tiers, cheapest first, and save the centroids.

    Tiers are a basis for shared country groups, and their centroids serve as initial ladders for cold-start apps.
    """
    output = output or new_shared_path(spark, "price-tiers")
    run = build_latest_run(spark, data_dir)
    valid_records = (
        with_floor_prices(explode_country_records(run.snapshots))
        .dropna(subset=PRICE_COLUMNS)
        .filter(F.least(*PRICE_COLUMNS) > 0)
    )
    log_prices = F.array(*map(F.ln, PRICE_COLUMNS)).alias("point")
    records = materialize(
        run.beside_tenants(valid_records).select(
            "tenant_id", "row_pos", "country", log_prices
        )
    )

    clustered = cluster_points(records, tiers)
    centroid_prices = [
        F.exp(F.avg(F.col("point")[i])).alias(name)
        for i, name in enumerate(PRICE_COLUMNS)
    ]
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("records"), *centroid_prices
    )
    sorted_centroids = F.sort_array(
        F.collect_list(F.struct(F.col("p50").alias("tier_p50_cpm"), *centroids.columns))
    )
    ranked_centroids = centroids.select(
        F.posexplode(sorted_centroids).alias("tier", "centre")
    ).select("tier", "centre.*")
    saved_centroids = store(ranked_centroids, f"{output}/tier_centres")
    return clustered.join(saved_centroids, "cluster").select(
        "tenant_id", "row_pos", "country", "tier", "tier_p50_cpm"
    )


def cluster_points(df: DataFrame, num_clusters: int) -> DataFrame:
    """Add the k-means ``cluster`` of each row's ``point``. No cluster is empty, given enough distinct points.

    Whether or not the initial fit converges, points are reassigned until at most 5% are closer to another centroid.
    Raises ``ArithmeticError`` if that threshold isn't reached.
    """
    if df.isEmpty():
        return df.withColumn("cluster", F.lit(0))
    points = df.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(
        k=num_clusters,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CENTRE_TOLERANCE,
        predictionCol="cluster",
    )
    clustered = kmeans.fit(points).transform(points).drop("features")
    for _ in range(_MAX_CHECKS):
        centroids = _compute_centres(clustered)
        for empty_cluster in sorted(set(range(num_clusters)) - centroids.keys()):
            clustered = _reseed_empty_cluster(clustered, empty_cluster)
        nearest = _nearest_cluster(
            centroids if len(centroids) == num_clusters else _compute_centres(clustered)
        )
        if (
            clustered.agg(F.avg((nearest != F.col("cluster")).cast("int"))).first()[0]
            <= _MAX_MISPLACED
        ):
            return clustered
        clustered = df.withColumn("cluster", nearest)
    raise ArithmeticError(
        f"The price tiers didn't settle within {_MAX_CHECKS} further passes"
    )


def _compute_centres(clustered: DataFrame) -> dict[int, list[float]]:
    centroid = F.array(*(F.avg(F.col("point")[i]) for i in range(len(PRICE_COLUMNS))))
    return dict(clustered.groupBy("cluster").agg(centroid).collect())


def _nearest_cluster(centroids: dict[int, list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum((F.col("point")[i] - value) ** 2 for i, value in enumerate(centroid))

    candidates = (
        F.struct(squared_distance(centroid), F.lit(cluster).alias("cluster"))
        for cluster, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))["cluster"]


def _reseed_empty_cluster(clustered: DataFrame, cluster: int) -> DataFrame:
    """Reseed an empty ``cluster`` with the maximum point among clusters that have multiple distinct points."""
    bounds = clustered.groupBy("cluster").agg(
        F.min("point").alias("lowest"), F.max("point").alias("highest")
    )
    seed_point = (
        bounds.filter(F.col("lowest") != F.col("highest"))
        .agg(F.max("highest"))
        .first()[0]
    )
    if seed_point is None:
        return clustered
    return clustered.withColumn(
        "cluster",
        F.when(F.col("point") == F.lit(seed_point), cluster).otherwise(
            F.col("cluster")
        ),
    )
