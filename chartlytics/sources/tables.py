"""Reading stored tables by name from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

# Tables whose rows are large documents (whole files, whole pages), which are costly to parse.
DOCUMENT_TABLES = {"chart_files", "chart_pages"}

#: Session setting: deal the rows of document tables out to so many partitions before parsing. Unset, a table is
#: parsed in the splits it is stored in; set it where a table lies in fewer splits than there are cores.
DOCUMENT_PARTITIONS = "spark.chartlytics.documentPartitions"


def table_path(root: str, name: str) -> str:
    """Location of a stored table: <root>/<name>.parquet."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table `name` under `root`."""
    df = spark.read.parquet(table_path(root, name))
    partitions = spark.conf.get(DOCUMENT_PARTITIONS, None) if name in DOCUMENT_TABLES else None
    return df.repartition(int(partitions)) if partitions else df


def table_glob(root: str, name: str) -> str:
    """A path pattern matching the table `name` under `root`, whether a file or a folder.

    File stream sources need a folder or a pattern, not a single file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
