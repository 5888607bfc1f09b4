"""Reconstruct each notice's history from the copies stored by successive loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from tenderlake.operators.ordering import with_window_columns
from tenderlake.plans.merges import latest_refined
from tenderlake.schemas import DOC_ID, KEY, STATUS, VALUE


def notice_versions(stored_df: DataFrame) -> DataFrame:
    """Collapse consecutive copies with the same status and value into SCD Type 2 rows."""
    order_by = ["ingested_at", DOC_ID]
    tracked_fields = struct(STATUS, VALUE)
    one = lit(1)
    copies_df = with_window_columns(
        stored_df.where(isnotnull(KEY)).select(KEY, *order_by, STATUS, VALUE),
        [KEY],
        order_by,
        running={"copy": one},
        total={"n_all": one},
        previous={"before": tracked_fields},
    )
    version_starts_df = copies_df.where(~tracked_fields.eqNullSafe(col("before"))).drop(
        "before", DOC_ID
    )
    versions_df = with_window_columns(
        version_starts_df,
        [KEY],
        ["copy"],
        running={"version": one},
        following={"next": struct("copy", "ingested_at")},
    )
    return versions_df.select(
        KEY,
        col("version").cast("int").alias("version"),
        STATUS,
        VALUE,
        col("ingested_at").alias("valid_from"),
        col("next.ingested_at").alias("valid_to"),
        (coalesce("next.copy", col("n_all") + 1) - col("copy")).alias("n_copies"),
    )


def snapshot(stored_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the refined view of the copies ingested before ``as_of``, a naive UTC datetime."""
    cutoff = lit(as_of.isoformat()).cast("timestamp_ntz")
    return latest_refined(stored_df.where(col("ingested_at") < cutoff), DOC_ID)
