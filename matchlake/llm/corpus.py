"""Reader for a corpus folder with Parquet tables of documents, benchmark items and web pages."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.folders import Folder

_BYTES_PER_TASK = 2 * 1024 * 1024


class Corpus:
    """Reads ``<table>.parquet``, a file or a folder, from any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Documents, with ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
        return self._read("documents")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must not appear in the training data."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Web pages, with ``page_id``, ``url`` and ``html`` columns."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        """Read a table, repartitioning it if its files are too small to be split across cores."""
        path = f"{self._folder}/{table}.parquet"
        df = self._spark.read.parquet(path)
        num_partitions = Folder(self._spark, path).size() // _BYTES_PER_TASK + 1
        needs_repartition = (
            1 < num_partitions <= self._spark.sparkContext.defaultParallelism
        )
        return df.repartition(num_partitions) if needs_repartition else df
