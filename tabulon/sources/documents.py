"""Register documents: one JSON object per file holding a register id and a list of purchases.

``{"numero_caja": "caja1", "compras": [[{"nombre": ..., "cantidad": ..., "precio_unitario": ...}, ...], ...]}``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quantities and prices are read as text so that numbers written as strings ("8.91") and as JSON numbers (16)
# are both kept exactly; coercion happens later and is the same for every source.
ITEM = T.StructType([
    T.StructField("nombre", T.StringType()),
    T.StructField("cantidad", T.StringType()),
    T.StructField("precio_unitario", T.StringType()),
])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("numero_caja", T.StringType()),
    T.StructField("compras", T.ArrayType(T.ArrayType(ITEM))),
])


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def empty_documents(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("file_name", T.StringType()), *DOCUMENT_SCHEMA.fields])
    return spark.createDataFrame([], schema)


def read_register_documents(spark: SparkSession, folder: str | None) -> DataFrame:
    """Every ``*.json`` file directly inside ``folder`` (not recursive), with a declared schema.

    A blank or missing folder gives no rows rather than an error. Columns: file_name, numero_caja, compras.
    """
    if not folder or not folder.strip() or not _exists(spark, folder):
        return empty_documents(spark)
    docs = (spark.read.schema(DOCUMENT_SCHEMA)
            .option("multiLine", "true")
            .option("mode", "PERMISSIVE")
            .option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", "false")
            .json(folder))
    return docs.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                       "numero_caja", "compras")


def read_document_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``*.json`` register documents arriving in ``folder`` as a stream (same columns as the batch reader)."""
    reader = (spark.readStream.schema(DOCUMENT_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE")
              .option("pathGlobFilter", "*.json"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.json(folder)
    return docs.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                       F.lit(None).cast("bigint").alias("doc_id"), "numero_caja", "compras")
