"""Top-k selection from a large frequency table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``n``, without splitting ties.

    A sort with a large limit would shuffle every partition's top rows to a single partition. The
    cutoff is derived from a histogram instead, so only the selected rows leave their partition.
    """
    # Log-scale buckets about 1% wide keep the histogram to a few thousand rows at any input size.
    bucket = floor(log2("n") * 64)
    histogram = counts.groupBy(bucket.alias("level")).count().collect()
    min_bucket, cumulative_rows = 1 << 62, 0
    for row in sorted(histogram, reverse=True):
        cumulative_rows += row["count"]
        if cumulative_rows > max_rows:
            break
        min_bucket = row["level"]
    return counts.where(bucket >= min_bucket)
