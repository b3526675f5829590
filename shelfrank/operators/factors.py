"""Scoring with stored latent factors: predictions, top-k lists, item similarity.

A vector is usable when it is non-null, has the model's length and holds no
null or NaN element.  Cosine similarity additionally needs a non-zero norm.
All-pairs work (every user against every product, every product against
every other) runs blocked, see ``blocked.dense_top_k`` and ``blocked.longest_first_top_k``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import as_doubles, dot, is_usable, norm
from ..session import shared_dir
from .blocked import dense_top_k, grouped_dense_top_k, longest_first_top_k
from .ratings import latest_rating_per_pair

FACTOR_DIMS = 8
USER_LIST_LENGTH = 20
SIMILAR_LIST_LENGTH = 200
SIMILARITY_THRESHOLD = 0.4


def usable_vectors(factors: DataFrame, id_col: str, dims: int = FACTOR_DIMS,
                   nonzero: bool = False) -> DataFrame:
    """Rows with a usable ``features`` vector, widened to doubles."""
    kept = factors.select(id_col, as_doubles("features").alias("features")) \
                  .filter(is_usable("features", dims))
    if nonzero:
        kept = kept.filter(norm("features") > 0)
    return kept


def predict_scores(pairs: DataFrame, user_factors: DataFrame, product_factors: DataFrame,
                   dims: int = FACTOR_DIMS) -> DataFrame:
    """Dot-product prediction for each distinct (user, product) with both vectors."""
    users = usable_vectors(user_factors, "user_id", dims).withColumnRenamed("features", "u")
    items = usable_vectors(product_factors, "product_id", dims).withColumnRenamed("features", "p")
    distinct_pairs = pairs.select("user_id", "product_id").distinct()
    return (distinct_pairs.join(users, "user_id").join(items, "product_id")
                          .select("user_id", "product_id", dot("u", "p").alias("prediction")))


def recommend_for_users(user_factors: DataFrame, product_factors: DataFrame,
                        k: int = USER_LIST_LENGTH, dims: int = FACTOR_DIMS) -> DataFrame:
    """Per user the ``k`` products with the highest positive dot product (rated ones included).

    A user is scored only against products whose vectors are long enough to enter the list.
    """
    users = usable_vectors(user_factors, "user_id", dims)
    items = usable_vectors(product_factors, "product_id", dims)
    return longest_first_top_k(users, items, "user_id", "product_id", k)


def finite_vectors(factors: DataFrame) -> DataFrame:
    """The rows without an infinite element in ``features``."""
    return factors.filter(~F.coalesce(F.exists("features", lambda x: F.abs(x) == float("inf")), F.lit(False)))


def fold_in_users(ratings: DataFrame, user_factors: DataFrame, product_factors: DataFrame,
                  reg: float, dims: int = FACTOR_DIMS) -> DataFrame:
    """Vectors (user_id, features) of users who rated but have no usable vector yet.

    A vector minimises the squared error over the user's n current ratings of
    products with usable vectors, plus ``reg`` * n times its own squared length, as
    a training step with fixed product vectors does.  Vectors with infinite
    elements are not usable.  Only sums of fixed size per user are shuffled.
    """
    known = usable_vectors(finite_vectors(user_factors), "user_id", dims).select("user_id")
    rated = latest_rating_per_pair(ratings.join(known, "user_id", "left_anti")).join(
        usable_vectors(finite_vectors(product_factors), "product_id", dims), "product_id")
    y = [F.col("features")[i] for i in range(dims)]
    upper = [(i, j) for i in range(dims) for j in range(i, dims)]
    sums = rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(y[i] * y[j]) for i, j in upper]).alias("products"),
        F.array(*[F.sum(F.col("score") * v) for v in y]).alias("target"))

    def solve(batches):
        rows, columns = np.array(upper).T
        for pdf in batches:
            if len(pdf):
                left = np.zeros((len(pdf), dims, dims))
                left[:, rows, columns] = left[:, columns, rows] = np.stack(pdf["products"])
                left += reg * pdf["n"].to_numpy()[:, None, None] * np.eye(dims)
                found = np.linalg.solve(left, np.stack(pdf["target"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": pdf["user_id"], "features": list(found)})

    return sums.mapInPandas(solve, "user_id long, features array<double>")


def factor_similarity(product_factors: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                      k: int = SIMILAR_LIST_LENGTH, dims: int = FACTOR_DIMS) -> DataFrame:
    """Per product up to ``k`` other products with cosine strictly above ``threshold``.

    The cut makes the edge set asymmetric: b may be among a's best without a
    being among b's.
    """
    items = usable_vectors(product_factors, "product_id", dims, nonzero=True)
    return dense_top_k(items, items, "product_id", "product_id", k, threshold=threshold,
                       cosine=True, exclude_self=True, out_right="neighbor_id",
                       score_col="similarity")


def prediction_rmse(observed: DataFrame, predictions: DataFrame) -> DataFrame:
    """RMSE over observed rows whose pair has a prediction; rows scored and dropped.

    Each observed row counts once (a pair present m times counts m times),
    because predictions hold one value per pair.
    """
    scored = observed.select("user_id", "product_id", "score").join(
        predictions.select("user_id", "product_id", "prediction"), ["user_id", "product_id"], "left")
    err = F.col("prediction") - F.col("score")
    return scored.agg(
        F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), err * err))).alias("rmse"),
        F.count("prediction").alias("rows_scored"),
        F.count_if(F.col("prediction").isNull()).alias("rows_dropped"))


# Approximate neighbors: each product scores only the products of the
# clusters nearest to it, enough clusters to hold PROBE_BUDGET x k products.
CLUSTER_SIZE = 128
PROBE_BUDGET = 8
# Similarities of products and centres that a task holds at once.
PROBE_CELLS = 1 << 21


def approx_similar_products(product_factors: DataFrame, threshold: float = SIMILARITY_THRESHOLD,
                            k: int = SIMILAR_LIST_LENGTH, dims: int = FACTOR_DIMS,
                            cluster_size: int = CLUSTER_SIZE, probe_budget: int = PROBE_BUDGET,
                            seed: int = 42) -> DataFrame:
    """Approximate top-``k`` cosine neighbors above ``threshold`` per product.

    Spherical k-means (Spark ML, cosine distance) groups the unit vectors
    into clusters of about ``cluster_size``.  A product probes clusters in
    order of centre similarity until they hold ``probe_budget * k``
    products, and is scored exactly against those only, so the work per
    product stays constant as the catalogue grows instead of growing with it.
    Similarities of returned rows are exact; only recall is approximate.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    shared_dir(product_factors.sparkSession)
    items = usable_vectors(product_factors, "product_id", dims, nonzero=True)
    unit = items.select("product_id", F.transform(
        "features", lambda x: x / norm("features")).alias("features")).checkpoint(eager=True)
    n = unit.count()
    if n < 2:     # a lone product has no neighbors, and k-means needs rows
        return factor_similarity(product_factors, threshold, k, dims)
    clusters = max(2, round(n / cluster_size))
    model = KMeans(k=clusters, seed=seed, maxIter=20, distanceMeasure="cosine",
                   featuresCol="vec", predictionCol="home").fit(
        unit.withColumn("vec", array_to_vector("features")))
    homes = model.transform(unit.withColumn("vec", array_to_vector("features"))) \
                 .select("product_id", "features", F.col("home").cast("int"))
    homes = homes.checkpoint(eager=True)
    sizes = {r.home: r.n for r in homes.groupBy("home").agg(F.count(F.lit(1)).alias("n")).collect()}
    centres = np.array([c / np.linalg.norm(c) for c in model.clusterCenters()])
    size_vec = np.array([sizes.get(c, 0) for c in range(len(centres))])
    budget = probe_budget * k
    step = max(1, PROBE_CELLS // len(centres))

    def probes(batches):
        for pdf in batches:
            vecs, groups = np.vstack(pdf["v"].to_numpy()), []
            for at in range(0, len(vecs), step):
                order = np.argsort(-(vecs[at:at + step] @ centres.T), axis=1)
                cum = np.cumsum(size_vec[order], axis=1)
                depth = np.minimum((cum < budget).sum(axis=1) + 1, len(centres))
                groups += [o[:d].astype(np.int32) for o, d in zip(order, depth)]
            yield pdf.assign(g=groups)

    rhs = homes.select(F.col("home").alias("g"), F.col("product_id").alias("id"), F.col("features").alias("v"))
    lhs = rhs.drop("g").mapInPandas(probes, "id long, v array<double>, g array<int>")
    return grouped_dense_top_k(lhs, rhs, k, threshold, exclude_self=True, out_left="product_id",
                               out_right="neighbor_id", score_col="similarity")
