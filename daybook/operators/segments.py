"""Behavioural segments of users, found by clustering instead of fixed bands.

Many users have the same accounts and activity, so the clustering runs over the
distinct combinations, weighted by their users.  It is started several times and
the tightest result is taken, as a single start can end in a poor one.  Random
first centres differ more between starts than spread-out ones, so they serve
better here.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["open_accounts", "open_transactions_7d", "open_transactions_30d"]
# Activity spans several orders of magnitude; accounts held do not.
FEATURES = ["CAST(open_accounts AS DOUBLE)", "ln(1 + open_transactions_7d)", "ln(1 + open_transactions_30d)"]
STARTS = 12


def user_segments(users: DataFrame, k: int = 4, starts: int = STARTS) -> DataFrame:
    """(user_id_hashed, segment, open_accounts, open_transactions_7d, open_transactions_30d).

    ``users`` has one row per user.  Features are scaled to mean 0 and standard
    deviation 1 (a constant one to 0).  Segments are numbered from 1 by falling
    mean of the 30-day transactions.  With fewer than ``k`` distinct users there
    is a segment for each.  Users with equal measures share a segment.
    """
    kinds = users.groupBy(*MEASURES).agg(F.count("*").alias("users")).checkpoint()
    distinct = kinds.count()
    if not distinct:
        return users.select("user_id_hashed", F.lit(1).alias("segment"), *MEASURES)
    total = kinds.agg(F.sum("users").alias("n"), *[
        F.expr(f"sum(users * {f}) / sum(users) AS m{i}") for i, f in enumerate(FEATURES)]).first()
    spread = kinds.agg(*[F.expr(f"sqrt(sum(users * pow({f} - {total[f'm{i}']!r}D, 2)) / sum(users)) AS s{i}")
                         for i, f in enumerate(FEATURES)]).first()
    scaled = F.array(*[F.expr(f"({f} - {total[f'm{i}']!r}D) / {spread[i]!r}D") if spread[i] > 1e-12 else F.lit(0.0)
                       for i, f in enumerate(FEATURES)])
    points = kinds.withColumn("features", array_to_vector(scaled)).withColumn(
        "weight", F.col("users").cast("double")).cache()
    models = [KMeans(k=min(k, distinct), initMode="random", weightCol="weight", seed=seed, maxIter=200, tol=1e-6).fit(points)
              for seed in range(starts if distinct > k else 1)] if distinct > 1 else []
    if models:
        best = min(models, key=lambda m: m.summary.trainingCost)
        placed = best.transform(points).drop("features", "weight")
    else:
        placed = points.withColumn("prediction", F.lit(0)).drop("features", "weight")
    placed = placed.checkpoint()
    points.unpersist()
    # One row for each segment, at most k.
    order = placed.groupBy("prediction").agg(
        F.expr("sum(users * open_transactions_30d) / sum(users) AS mean_30d")).selectExpr(
        "prediction", "CAST(row_number() OVER (ORDER BY mean_30d DESC, prediction) AS INT) AS segment")
    numbered = placed.join(F.broadcast(order), "prediction").select(*MEASURES, "segment")
    return users.join(numbered, MEASURES).select("user_id_hashed", "segment", *MEASURES)
