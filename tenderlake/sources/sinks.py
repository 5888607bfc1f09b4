"""Write documents and rejected records to a ``Table``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnull, lit, when

from tenderlake import schemas
from tenderlake.operators.payloads import with_reject_source
from tenderlake.sources.table import PART, REJECTS, ROWS, PendingVersion, Table

DOCUMENT_ID = "document_id"


def assign_document_ids(
    df: DataFrame, load_number: int, position_cols: Sequence[str]
) -> DataFrame:
    """Add ``document_id``, built from the load number and each row's unique position in the input.

    Duplicate records get distinct ids, and the ids are deterministic across task retries.
    """
    return df.withColumn(DOCUMENT_ID, concat_ws("-", lit(load_number), *position_cols))


def append_documents(df: DataFrame, target: Table, position_cols: Sequence[str]) -> int:
    """Append rows with new ids, without deduplicating, and return the number of rows written.

    An empty batch writes nothing. The ids can be read from the table's latest version.
    """
    with target.appending() as pending:
        pending.write(assign_document_ids(df, pending.number, position_cols))
    return pending.counts[ROWS]


def write_records(
    pending: PendingVersion,
    df: DataFrame,
    columns: Sequence[str],
    source: str,
    id_column: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write exploded payloads in one pass: valid records with new ids, invalid ones as rejects.

    ``source`` is the name of the input table, and ``id_column`` identifies its rows.
    """
    position_cols = [id_column, "pos"]
    routed_df = with_reject_source(
        assign_document_ids(df, pending.number, position_cols), source, id_column
    )
    routed_df = routed_df.withColumn(
        PART, when(isnull("reason"), ROWS).otherwise(REJECTS)
    )
    columns_by_part = {
        ROWS: [DOCUMENT_ID, *position_cols, *columns],
        REJECTS: schemas.REJECTS.names,
    }
    pending.write_split(routed_df, columns_by_part, partition_by)
