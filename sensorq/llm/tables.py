"""Reading tables and keeping intermediate ones for the operators here."""

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sensorq.sources.tables import read_table
from sensorq.sources.workspace import scratch_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Paths of the tables that stored() wrote in this process, by folder name, which is unique.
_written: dict[str, str] = {}


def columns_of(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of root/name.parquet and no others."""
    return read_table(spark, root, name).select(*columns)


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Shuffle files of a query that runs inside go when that query ends."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder under spark.checkpoint.dir and read it back.

    This cuts the lineage: later steps read finished files that every
    executor sees, so a lost executor costs only its own tasks. df runs
    exactly once, and its shuffle files are freed with it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(path)
    _written[path.rpartition("/")[2]] = path
    return spark.read.schema(df.schema).parquet(path)


def dropped(df: DataFrame) -> None:
    """Delete the table that stored() wrote for df, once nothing reads it; other tables stay."""
    spark = df.sparkSession
    for name in {file.split("/")[-2] for file in df.inputFiles()} & _written.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
