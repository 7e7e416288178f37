"""Streaming ingestion of daily CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from searoom.jobs.ingest import FILES_PER_COMMIT, IngestOptions, ingest_files
from searoom.settings import DAILY_FILE_PATTERN, Circle
from searoom.sources.files import FileEntry, list_entries, is_hidden, escape_glob
from searoom.streaming.targets import StreamTarget

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    target: StreamTarget,
    pattern: str = DAILY_FILE_PATTERN,
    circle: Circle = Circle(),
    options: IngestOptions = IngestOptions(),
) -> StreamingQuery:
    """Watch a directory and ingest each new matching file once. Files must land atomically.

    A CSV stream would apply one header to every file, so this streams only file metadata, never
    content, and passes it to the idempotent batch ingest.
    Spark's file source skips empty and hidden files, so those are listed separately at startup
    and in every batch.
    """
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(LISTING_SCHEMA)
        .options(pathGlobFilter=pattern, maxFilesPerTrigger=FILES_PER_COMMIT)
        # By default, a file copied in with its old modification time would be ignored.
        .option("maxFileAge", "36500d")
        .load(escape_glob(input_dir))
        .select("path", "length", unix_millis("modificationTime").alias("modified_ms"))
    )

    seen_entries: set[FileEntry] = set()

    def ingest_skipped_files() -> None:
        files = [
            entry for entry in list_entries(spark, input_dir, pattern) if entry.is_file
        ]
        skipped_files = [
            entry for entry in files if not entry.size or is_hidden(entry.name)
        ]
        if entries := [entry for entry in skipped_files if entry not in seen_entries]:
            ingest_files(
                spark, entries, target.table_dir, circle, resume=True, extras=options
            )
            seen_entries.update(entries)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        # Deduplicate, as Spark lists each file twice if the directory name needed escaping.
        entries = [
            FileEntry(path, path.rpartition("/")[2], True, size, modified_ms)
            for path, size, modified_ms in sorted(set(batch_df.collect()))
        ]
        ingest_files(spark, entries, target.table_dir, circle, extras=options)
        ingest_skipped_files()

    ingest_skipped_files()
    return target.start(spark, file_stream.writeStream.foreachBatch(ingest_batch))
