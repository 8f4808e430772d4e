"""Replay a stored table through a streaming job to rebuild its tables or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.deliveries.files import read_folder_lines, unpack_files
from touchline.sources import files
from touchline.sources.arrivals import read_parquet_stream
from touchline.sources.scratch import scratch_path
from touchline.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_column: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay `df` through a job in batches ordered by `arrival_column`, and return its result.

    The job is stopped after every batch and restarted from its checkpoint.
    """
    staging_dir = scratch_path(job.spark, "waiting")
    _with_batch_number(df, arrival_column, num_batches).write.partitionBy(
        "batch"
    ).parquet(staging_dir)
    if not files.list_names(job.spark, staging_dir):
        df.write.parquet(f"{staging_dir}/batch=0")
    return _replay_batches(
        job, staging_dir, lambda inbox: read_parquet_stream(job.spark, inbox, df.schema)
    )


def replay_files(
    job: StreamJob, delivered_files: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Like `replay`, but unpack a table of delivered files into real files for the job to read."""
    staging_dir = scratch_path(job.spark, "waiting")
    subfolder = F.format_string("batch=%s/%s", "batch", "delivery_id")
    unpack_files(
        _with_batch_number(delivered_files, "received_at", num_batches),
        staging_dir,
        subfolder,
    )
    return _replay_batches(
        job,
        staging_dir,
        lambda inbox: read_folder_lines(job.spark, inbox, streaming=True),
    )


def _with_batch_number(
    df: DataFrame, arrival_column: str, num_batches: int
) -> DataFrame:
    """Assign rows to batches of roughly equal size. Rows with equal arrival values share a batch."""
    quantiles = [
        (batch_number + 1) / num_batches for batch_number in range(num_batches)
    ]
    upper_bounds = (
        df.agg(
            F.percentile_approx(arrival_column, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    data_type = df.schema[arrival_column].dataType
    exceeds_bound = [
        (F.col(arrival_column) > F.lit(bound).cast(data_type)).cast("int")
        for bound in upper_bounds[:-1]
    ]
    return df.withColumn("batch", F.zeroifnull(sum(exceeds_bound, F.lit(0))))


def _replay_batches(
    job: StreamJob, staging_dir: str, read_stream: Callable[[str], DataFrame]
) -> DataFrame:
    inbox = scratch_path(job.spark, "inbox")
    files.make_folder(job.spark, inbox)
    stream = read_stream(inbox)
    batch_numbers = [
        int(name.removeprefix("batch="))
        for name in files.list_names(job.spark, staging_dir)
    ]
    for batch_number in sorted(batch_numbers):
        files.rename(
            job.spark, f"{staging_dir}/batch={batch_number}", f"{inbox}/{batch_number}"
        )
        job.run(stream, inbox=inbox)
    return job.read()
