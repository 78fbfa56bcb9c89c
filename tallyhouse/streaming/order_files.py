"""Loading new order export files into Silver, each file and each record once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.ingest import SOURCE_FILE, accepted_from_staged, rejected_from_staged, with_typing
from tallyhouse.operators.layers import quality_filter, with_derived_columns, with_sales_columns
from tallyhouse.schemas import BRONZE, RECORD_FIELDS, SILVER, SILVER_PARTITIONS
from tallyhouse.sinks.monthly_versions import matching_paths
from tallyhouse.sources.order_csv import read_order_csv

_BROKER_FIELDS = {*BRONZE.fieldNames(), "processing_timestamp"} - set(RECORD_FIELDS)

# Silver rows of a file: no broker's columns, but the file's name.
FILE_SILVER = T.StructType(
    [T.StructField(SOURCE_FILE, T.StringType()), *[f for f in SILVER.fields if f.name not in _BROKER_FIELDS]]
)
_FILES = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class FileLoadPaths:
    """Folders of a load: Silver by Year and Month, rejected rows by batch, and which files were loaded."""

    silver: str
    rejects: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> FileLoadPaths:
        root = root.rstrip("/")
        return cls(f"{root}/silver", f"{root}/rejects", f"{root}/_checkpoints/order-files")


def read_file_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows that came from files; none before the first load."""
    if not matching_paths(spark, f"{path}/Year=*"):
        return spark.createDataFrame([], FILE_SILVER)
    return spark.read.schema(FILE_SILVER).parquet(path).select(*FILE_SILVER.fieldNames())


def new_records(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Silver rows whose record is not among the ``held`` ones, each record once.

    Records are the same when all 20 fields are equal, nulls and NaN included.
    Each keeps the first file by name that has it. New and held records are
    grouped together, so each is shuffled once, and only its fields are.
    """
    # Equal records have equal dates, so only the months of the new rows are read; their list is short.
    month = F.coalesce(F.col("Year") * 12 + F.col("Month"), F.lit(0))
    seen = rows.select(month.alias("month"), SOURCE_FILE).distinct().collect()
    # files are numbered by name, as Spark aggregates numbers without sorting the rows
    names = sorted({r[SOURCE_FILE] for r in seen})
    files = F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(names)), f"file long, {SOURCE_FILE} string"))
    known = held.where(month.isin([*{r.month for r in seen}])).select(*RECORD_FIELDS, F.lit(-1).cast("long").alias("file"))
    records = rows.join(files, SOURCE_FILE).select(*RECORD_FIELDS, "file").unionByName(known)
    first = records.groupBy(*RECORD_FIELDS).agg(F.min("file").alias("file")).where("file >= 0")
    return with_derived_columns(first.join(files, "file")).select(*FILE_SILVER.fieldNames())


def load_new_files(spark: SparkSession, exports: str, paths: FileLoadPaths) -> None:
    """Load the order files in ``exports`` that no earlier run has loaded, then stop.

    A stream over the file names remembers in its checkpoint which were loaded.
    Rows that fail typing go to ``rejects`` with their reason; records that pass
    Silver's rules and are not held yet are added to ``silver``. A batch that was
    cut off runs again and finds what it had already added, so nothing counts
    twice. Files must be complete when they appear, and a name with one of ``[]{}*?``
    stops the load, as Spark's CSV reader takes it for a pattern. One run at a time.
    """

    def load(files: DataFrame, batch: int) -> None:
        names = [r.path for r in files.collect()]
        if not names:
            return
        session = files.sparkSession
        staged = with_typing(read_order_csv(session, names)).persist(StorageLevel.DISK_ONLY)
        try:
            rejects = f"{paths.rejects}/batch={batch}"
            if not matching_paths(session, f"{rejects}/_SUCCESS"):
                rejected_from_staged(staged).write.mode("append").parquet(rejects)
            rows = quality_filter(with_sales_columns(accepted_from_staged(staged)))
            added = new_records(rows, read_file_silver(session, paths.silver))
            added.hint("rebalance", *SILVER_PARTITIONS).write.mode("append").partitionBy(*SILVER_PARTITIONS).parquet(paths.silver)
        finally:
            staged.unpersist()

    # only the names are asked for, so no file is read here
    names = spark.readStream.format("binaryFile").schema(_FILES).load(exports).select("path")
    query = names.writeStream.foreachBatch(load).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
