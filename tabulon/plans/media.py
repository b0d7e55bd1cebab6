"""Media jobs: audio catalog and downmix over ``audio_files``; pixel features and payload decoding over
``image_uploads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import media as ops
from tabulon.sources.tables import read_table


def audio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.wav_header(read_table(spark, data_dir, "audio_files").select("path", "content"))


def audio_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rate, channels, bits and frames of every file; non-WAV files are flagged with null fields."""
    return audio(spark, data_dir).select("path", "is_wav", "sample_rate", "channels", "bits", "frames",
                                         "multi_channel")


def audio_downmix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mono sample per frame of every 16-bit PCM file (mean of its channels)."""
    return ops.downmix(audio(spark, data_dir))


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_uploads").select("upload_id", "image", "payload")


def image_pixel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """28x28 grey pixel rows of uploaded images (luminance, box-average resize, flatten)."""
    return ops.image_features(uploads(spark, data_dir)).select("upload_id", "pixels")


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded base64 payloads and whether they equal the image bytes."""
    up = uploads(spark, data_dir).withColumn("decoded", ops.decode_payload("payload"))
    return up.select("upload_id", "decoded",
                     F.coalesce(F.col("decoded") == F.col("image.data"), F.lit(False)).alias("matches"))


# ---- DuckDB statements used as independent checks ----

PAYLOAD_DECODE_SQL = """
WITH s AS (
  SELECT upload_id, image, CASE WHEN payload LIKE 'b''%' THEN substr(payload, 3) ELSE payload END AS p1
  FROM image_uploads
), t AS (
  SELECT upload_id, image, CASE WHEN p1 LIKE '%''' THEN substr(p1, 1, length(p1) - 1) ELSE p1 END AS p FROM s
)
SELECT upload_id, CASE WHEN regexp_full_match(p, '[A-Za-z0-9+/]*={0,2}') AND length(p) % 4 = 0
                       THEN from_base64(p) END AS decoded,
       COALESCE(CASE WHEN regexp_full_match(p, '[A-Za-z0-9+/]*={0,2}') AND length(p) % 4 = 0
                     THEN from_base64(p) = image.data END, false) AS matches
FROM t
"""
