"""Streaming ingestion of CSV files into the typed transaction table."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.schema import CODES, RAW_SCHEMA
from swipesift.sources.deliveries import parse_files, scan_lines
from swipesift.streaming.feeds import BatchTable, FileSource, RunningJob

_INGEST_SCHEMA = "split string, file_name string, " + ", ".join(
    f"{field.name} {'bigint' if field.name in CODES else field.dataType.simpleString()}"
    for field in RAW_SCHEMA
)


def ingest_files(spark: SparkSession, feed: FileSource, out_dir: str) -> RunningJob:
    """Append each file in the landing directory to table ``transactions`` exactly once.

    A micro-batch contains whole files, so it is parsed by the same rules as a batch load.
    """
    table = BatchTable(spark, f"{out_dir}/transactions", _INGEST_SCHEMA)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.put(parse_files(batch_df, feed.folder), batch_id, "split")

    lines_df = scan_lines(feed.reader(spark).text(feed.folder))
    return RunningJob(
        (feed.for_each_batch(lines_df, out_dir, ingest_batch),), table.read
    )
