"""The publisher's catalogue as a JSON document (``result.resources``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField(
                        "resources",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("name", T.StringType()),
                                    T.StructField("url", T.StringType()),
                                    T.StructField("last_modified", T.TimestampType()),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per listed resource: ``name``, ``url``, ``last_modified``.

    The document is a single JSON object, so it is read whole
    (``multiLine``); it lists files, not data, and stays small.
    """
    doc = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.inline("result.resources"))
