"""Read and write directories that hold one API response per file, named ``<id>.json``.

A name like ``<id>@20260202T101500000000.json`` also encodes the fetch timestamp, in UTC with
microsecond precision. Unlike a file's modification time, it is preserved when the directory is copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    rpad,
    to_timestamp_ntz,
    translate,
    when,
)

from tenderlake import schemas
from tenderlake.session import register_pickle_by_value
from tenderlake.sources import storage
from tenderlake.sources.landed import read_collection

register_pickle_by_value(__name__)

_FILE_NAME_PATTERN = r"/(-?\d+)(?:@(\d{8}T\d{12}))?\.json$"
_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and path for use on executors."""
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def write_response_files(
    responses_df: DataFrame,
    directory: str,
    name_column: str,
    time_column: str | None = None,
) -> int:
    """Write each non-empty ``payload`` as is to its own file in a new directory; return the count.

    Spark's built-in writers generate file names and append newlines, so tasks write the files directly.
    Each file is committed by a rename, which makes failed or retried tasks safe.
    """
    if storage.list_dir(responses_df.sparkSession, directory):
        raise FileExistsError(f"{directory} is not empty")
    storage.make_dir(responses_df.sparkSession, directory)
    qualified_path = storage.qualify_path(responses_df.sparkSession, directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(qualified_path)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for file_stem, payload in zip(batch["name"], batch["payload"]):
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(payload.as_buffer())
                fs.move(temp_path, f"{root}/{file_stem.as_py()}.json")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    # Cast to string, since formatting the timestamp would apply the session time zone.
    compact_timestamp = translate(
        col(time_column or name_column).cast("string"), " -:.", "T"
    )
    timestamp_suffix = (
        [rpad(compact_timestamp, len("yyyyMMddTHHmmssSSSSSS"), "0")]
        if time_column
        else []
    )
    file_stem = concat_ws("@", col(name_column).cast("string"), *timestamp_suffix)
    files_df = responses_df.where(octet_length("payload") > 0).select(
        file_stem.alias("name"), "payload"
    )
    return (
        files_df.mapInArrow(write_partition, "n_files long")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def read_response_files(
    spark: SparkSession, directory: str, id_column: str
) -> DataFrame:
    """Read each JSON file under ``directory`` as a row of ``id_column``, ``fetched_at`` and ``payload``.

    Files with no timestamp in their name default to the Unix epoch, so their IDs determine the order.
    """
    # The binaryFile source is several times faster per file than Spark's whole-text reader.
    reader = spark.read.format("binaryFile")
    files_df = reader.load(directory, pathGlobFilter="*.json", recursiveFileLookup=True)
    id_str, timestamp_str = (
        regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    invalid_name_error = raise_error(concat(lit("not named <number>.json: "), "path"))
    fetched_at = when(
        timestamp_str != "", to_timestamp_ntz(timestamp_str, lit(_TIME_FORMAT))
    )
    return files_df.select(
        coalesce(id_str.try_cast("long"), invalid_name_error).alias(id_column),
        coalesce(fetched_at, lit("1970-01-01").cast("timestamp_ntz")).alias(
            "fetched_at"
        ),
        col("content").cast("string").alias("payload"),
    )


def read_notice_pages(
    spark: SparkSession, location: str, as_files: bool = False
) -> DataFrame:
    """Read landed notice API responses from a table or a directory of files."""
    if as_files:
        return read_response_files(spark, location, "page_id")
    return read_collection(spark, location, schemas.NOTICE_PAGES)


def read_universities(
    spark: SparkSession, location: str, as_files: bool = False
) -> DataFrame:
    """Read landed university API responses from a table or a directory of files."""
    if as_files:
        return read_response_files(spark, location, "response_id")
    return read_collection(spark, location, schemas.UNIVERSITY_RESPONSES)
