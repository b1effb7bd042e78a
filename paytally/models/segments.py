"""Cluster banks into peer groups with similar decline and reversal rates."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.numbers import to_millionths
from paytally.schemas import NETWORK_BANK_KEY
from paytally.storage.scratch import stage

RATES = ("bd_pct", "td_pct", "reversal_success_pct")

_BANKS_PER_TASK = 200_000


def segment_banks(
    bank_df: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each bank's mean rates and k-means ``segment``, numbered by ascending ``td_pct``.

    Only months with all three rates between 0 and 100 are used. Each rate is scaled by its standard
    deviation across banks, so that no feature dominates the distance metric.
    """
    is_valid = reduce(operator.and_, (F.col(rate).between(0, 100) for rate in RATES))
    means = [(F.avg(to_millionths(rate)) / 1e6).alias(rate) for rate in RATES]
    means_df = stage(bank_df.filter(is_valid).groupBy(*NETWORK_BANK_KEY).agg(*means))

    # Cast to float to drop the trailing digits, which depend on summation order.
    stddev_exprs = (F.stddev_pop(rate).cast("float") for rate in RATES)
    count_exprs = (F.count("*"), F.approx_count_distinct(F.struct(*RATES)))
    bank_count, distinct_count, *stddevs = means_df.agg(
        *count_exprs, *stddev_exprs
    ).first()
    if distinct_count < 2:
        return means_df.withColumn("segment", F.lit(1))
    scaled = (
        F.col(rate) / std if std else F.lit(0.0) for rate, std in zip(RATES, stddevs)
    )
    features_df = means_df.withColumn("features", array_to_vector(F.array(*scaled)))

    # A seeded fit is reproducible only with deterministic partitioning and row order.
    num_partitions = math.ceil(bank_count / _BANKS_PER_TASK)
    train_df = features_df.repartition(
        num_partitions, *NETWORK_BANK_KEY
    ).sortWithinPartitions(*NETWORK_BANK_KEY)
    # Spark fails if initialisation finds fewer than k centres; one step per centre prevents this.
    k = min(num_segments, distinct_count)
    model = KMeans(k=k, initSteps=k, seed=seed, tol=0.005, maxIter=100).fit(train_df)

    declines = [centre[RATES.index("td_pct")] for centre in model.clusterCenters()]
    cluster_order = sorted(range(len(declines)), key=declines.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return model.transform(features_df).select(
        *means_df.columns, segment.alias("segment")
    )
