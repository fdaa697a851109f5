"""Join operator results back to the documents while shuffling as little text as possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from ringledger.operators.skew import fits_broadcast, prefilter_by_keys, spread_join


def skew_aware_join(
    docs: DataFrame,
    results: DataFrame,
    how: str = "inner",
    sizes: DataFrame | None = None,
    key: str = "key",
) -> DataFrame:
    """Join documents to materialised results, choosing the strategy by the size of the results.

    Small results are broadcast, so no text is shuffled. Otherwise hot keys are salted by source
    partition id, which spreads even identical rows. Inner and semi joins first filter out most
    unmatched rows. Passing ``sizes`` saves a pass over the data, as in ``spread_join``.
    """
    if fits_broadcast(results):
        return docs.join(broadcast(results), key, how)
    candidates = (
        prefilter_by_keys(docs, results, key) if how in ("inner", "left_semi") else docs
    )
    with_origin = candidates.withColumn("origin", spark_partition_id())
    return spread_join(
        with_origin, results.hint("merge"), key, how, ["origin"], sizes
    ).drop("origin")
