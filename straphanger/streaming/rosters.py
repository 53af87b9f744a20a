"""Merge daily roster files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from straphanger.plans.merge import merge_batch
from straphanger.sources import daily_rosters
from straphanger.sources.storage import Storage
from straphanger.streaming.files import Pace


def merge_rosters(
    spark: SparkSession, daily_dir: str, output: str, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that appends each daily file exactly once to the merged table ``output``.

    The stream only discovers new files. They are validated, keyed and written as in the batch
    merge. Each micro-batch writes its own ``batch=N`` partition, so replays are idempotent.
    """

    def process_batch(new_files_df: DataFrame, batch_id: int) -> None:
        files = sorted(daily_rosters.daily_file(*row) for row in new_files_df.collect())
        if files and not Storage(spark).exists(f"{output}/batch={batch_id}"):
            merge_batch(spark, files, f"{output}/batch={batch_id}")

    stream_df = trigger_config.watch_names(
        spark, f"{daily_dir}/{daily_rosters.FILE_PATTERN}"
    )
    return trigger_config.writer(stream_df, output).foreachBatch(process_batch).start()
