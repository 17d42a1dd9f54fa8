"""CSV archives, landing folders, stage folders and published targets.

Layouts:

* archive: CSV with a header and inferred types (a batch export of the feed);
* landing folder: headerless CSV files as senders deliver them, station_id
  plus the fourteen raw columns. A file's name is its delivery name and its
  modification time is when it landed;
* stage tables: headerless CSV of staged rows, partitioned by event day
  (`day=yyyy-MM-dd`, rows without event time under the default partition),
  so a reader of one day skips the other days' files;
* targets: CSV with a header line, replaced as a whole on every publish.

Writers and readers share one `header` setting (default off for landing and
stage folders) so that no file loses its first row. No white space is trimmed,
nulls are empty fields and NaN stays "NaN". CSV cannot tell an empty text from
a null, and files with line breaks inside fields cannot be split over tasks. So
these few texts are written as an escape character and a letter (see ESCAPED).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorq.operators.series import any_of
from sensorq.schema import RAW, RAW_COLUMNS, READINGS, STAGED, STAGED_COLUMNS, TARGET, TARGET_COLUMNS

STAGE_PARTITION = "day"

# CSV options that keep text exactly as it was.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
ESCAPE = "\x1b"
#: What is written after the escape character for each character that a field cannot hold.
ESCAPED = {ESCAPE: "b", "\n": "n", "\r": "r"}
EMPTY = ESCAPE + "e"


def _map_text(df: DataFrame, change) -> DataFrame:
    """df with change applied to every text column."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name for f in df.schema])


def to_csv_text(df: DataFrame) -> DataFrame:
    """Rows ready to be written as CSV: texts that it cannot hold are escaped."""

    def escape(text):
        escaped = text
        for character, letter in ESCAPED.items():
            escaped = F.replace(escaped, F.lit(character), F.lit(ESCAPE + letter))
        held = any_of([text.contains(character) for character in ESCAPED])
        return F.when(text == "", EMPTY).when(held, escaped).otherwise(text)

    return _map_text(df, escape)


def from_csv_text(df: DataFrame) -> DataFrame:
    """Rows as they were before to_csv_text; others are unchanged."""

    def restore(text):
        restored = F.replace(text, F.lit(EMPTY), F.lit(""))
        for character, letter in reversed(ESCAPED.items()):
            restored = F.replace(restored, F.lit(ESCAPE + letter), F.lit(character))
        return F.when(text.contains(ESCAPE), restored).otherwise(text)

    return _map_text(df, restore)


def csv_writer(df: DataFrame, header: bool):
    return to_csv_text(df).write.options(**EXACT_TEXT).option("header", str(header).lower())


def csv_reader(spark: SparkSession, header: bool):
    """A reader of CSV files, batch only; from_csv_text restores escaped texts."""
    return spark.read.options(**EXACT_TEXT).option("header", str(header).lower())


def write_archive(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export rows as a CSV archive with a header line."""
    csv_writer(df, True).mode(mode).csv(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV archive with its header and inferred column types.

    The columns of the readings table have their known types whatever the file
    holds (so "713.480" keeps its form, and a column of nulls or an empty
    archive changes nothing). Only further columns are inferred.
    """
    inferred = csv_reader(spark, True).option("inferSchema", "true").csv(path).schema
    known = {f.name: f for f in READINGS.fields}
    schema = T.StructType([known.get(f.name, f) for f in inferred.fields])
    return from_csv_text(csv_reader(spark, True).schema(schema).csv(path))


def append_landing(df: DataFrame, path: str, header: bool = False, keys=("station_id",)) -> None:
    """Append a batch of feed rows to a landing folder as new headerless files.

    Earlier files are never rewritten.
    """
    csv_writer(df.select(*keys, *RAW_COLUMNS[1:]), header).mode("append").csv(path)


def read_feed(spark: SparkSession, path: str, header: bool = False, schema=RAW) -> DataFrame:
    """Batch read of a landing folder under the fixed raw schema (not inferred)."""
    return from_csv_text(csv_reader(spark, header).schema(schema).csv(path))


def with_delivery(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of a landing folder with the delivery of each: file_name and landed_at.

    A folder partitioned by these columns has them in its schema. Elsewhere
    they are the landed file's own name and modification time.
    """
    own = {"file_name": "_metadata.file_name", "landed_at": "_metadata.file_modification_time"}
    columns = [name for name in schema.fieldNames() if name not in own]
    delivery = [F.col(name if name in schema.fieldNames() else file).alias(name) for name, file in own.items()]
    return rows.select(*columns, *delivery)


def split_batches(df: DataFrame, path: str, batch_col: str = "Iterator", header: bool = False) -> None:
    """Write feed rows into one subfolder per batch number, in a single job.

    Rows are gathered by batch first, so the number of files follows the data
    and not the number of tasks.
    """
    out = df.select(batch_col, *RAW_COLUMNS).hint("rebalance", F.col(batch_col))
    csv_writer(out, header).mode("overwrite").partitionBy(batch_col).csv(path)


def read_batches(spark: SparkSession, path: str, batch_col: str = "Iterator", header: bool = False):
    """Read a folder split by batch number; the batch number comes from the folder."""
    schema = T.StructType([*RAW.fields, T.StructField(batch_col, T.IntegerType())])
    df = csv_reader(spark, header).schema(schema).option("basePath", path).csv(path)
    return from_csv_text(df.select("station_id", batch_col, *RAW_COLUMNS[1:]))


def with_stage_day(staged: DataFrame) -> DataFrame:
    return staged.withColumn(STAGE_PARTITION, F.to_date("date_time"))


def cluster_by_day(df: DataFrame, day: str = STAGE_PARTITION) -> DataFrame:
    """Gather the rows of each day for a day-partitioned write.

    Without this every task writes a file into every day folder it has rows
    for. Adaptive execution merges small days into one task and splits a large
    day over several, each of about the session's advisory partition size.
    """
    return df.hint("rebalance", F.col(day))


def write_stage(staged: DataFrame, path: str, mode: str = "append", header: bool = False) -> None:
    """Write staged rows to a stage table laid out by event day."""
    out = cluster_by_day(with_stage_day(staged.select(*STAGED_COLUMNS)))
    csv_writer(out, header).mode(mode).partitionBy(STAGE_PARTITION).csv(path)


def read_stage_days(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A stage table with the day column of its folders, so that filters on it skip whole days."""
    schema = T.StructType([*STAGED.fields, T.StructField(STAGE_PARTITION, T.DateType())])
    return from_csv_text(csv_reader(spark, header).schema(schema).csv(path))


def read_stage(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Batch read of a stage table under the fixed staged schema.

    Works for folders written by batch jobs and by streaming file sinks (whose
    commit log is honored, so files of unfinished micro-batches are ignored).
    """
    return read_stage_days(spark, path, header).select(*STAGED_COLUMNS)


def publish(df: DataFrame, path: str, files: int = None) -> None:
    """Replace a target folder with df as CSV with a header line in each file.

    files=None writes in parallel; files=n repartitions the final rows into n
    files (the work before it keeps its parallelism). The replace is not
    atomic: readers may briefly see an empty folder.
    """
    out = df.repartition(files) if files else df
    csv_writer(out, True).mode("overwrite").csv(path)


def read_target(spark: SparkSession, path: str, schema=TARGET) -> DataFrame:
    """Read a published target (header line, fixed schema)."""
    return from_csv_text(csv_reader(spark, True).schema(schema).csv(path))


def publish_imputed(imputed: DataFrame, path: str, files: int = None) -> None:
    """Publish gap-filled rows as the imputed target."""
    publish(imputed.select(*TARGET_COLUMNS), path, files)


def consolidate(spark: SparkSession, stage: str, target: str, files: int = 1) -> None:
    """Compact a stage table into a target of `files` CSV files with headers.

    files=None sizes the files by the data instead: the rows are rebalanced
    and adaptive execution cuts them into partitions of about
    spark.sql.adaptive.advisoryPartitionSizeInBytes, one file each, so a
    large stage is compacted in parallel rather than through one task.
    Rows are unchanged and the stage is left as it is.
    """
    if stage.rstrip("/") == target.rstrip("/"):
        raise ValueError("the target must differ from the stage it is built from")
    rows = read_stage(spark, stage)
    publish(rows if files else rows.hint("rebalance"), target, files)


def read_staged_target(spark: SparkSession, path: str) -> DataFrame:
    """Read a consolidated missing or extreme target (staged layout, header)."""
    return read_target(spark, path, STAGED)


def consolidate_missing(spark: SparkSession, stage: str, target: str, files: int = 1) -> None:
    """Compact the missing stage into its target folder."""
    consolidate(spark, stage, target, files)


def consolidate_extremes(spark: SparkSession, stage: str, target: str, files: int = 1) -> None:
    """Compact the extreme stage into its target folder."""
    consolidate(spark, stage, target, files)
