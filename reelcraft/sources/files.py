"""File sinks and sources: JSON lines, CSV layouts, text shards and Parquet.

Output file counts are set with ``repartition`` (a shuffle), never
``coalesce``, so a one-file output does not collapse the upstream scan into a
single task. File listing goes through Hadoop's FileSystem API of the session,
so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# CSV options that keep every text as it is, among them nulls apart from empty texts.
CSV_FIELDS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE = {**CSV_FIELDS, "emptyValue": '""'}
CSV_READ = {**CSV_FIELDS, "nullValue": None, "multiLine": "true", "mode": "PERMISSIVE"}


def write_json_lines(df: DataFrame, path: str, files: int | None = None,
                     compression: str = "gzip") -> None:
    """Overwrite ``path`` with JSON lines, in exactly ``files`` files when given."""
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").option("compression", compression).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, header: bool, max_records: int | None = None) -> None:
    """Overwrite ``path`` with CSV; quotes are doubled and fields with separators quoted."""
    w = df.write.mode("errorifexists").option("header", str(header).lower()).options(**CSV_WRITE)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Read CSV under a declared schema; quoted multi-line fields stay whole and bad numbers become null.

    No null token is set, so an unquoted empty field reads as null while a
    quoted empty field (how ``write_csv`` writes an empty string) stays ''.
    """
    return spark.read.schema(schema).option("header", str(header).lower()).options(**CSV_READ).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly under a Spark output folder (markers and hidden files left out)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(f"{path.rstrip('/')}/{n}" for n in names if not n.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete."""
    fs, target = _fs(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]
