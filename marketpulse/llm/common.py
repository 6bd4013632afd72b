"""Table access and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import fresh_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage without a second computation, and every executor can
    read the files after another one is lost.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def with_row_key(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart even where keys repeat or are null, and its name."""
    name = free_name(docs, "row_key")
    return docs.withColumn(name, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))), name
