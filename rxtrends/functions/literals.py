"""Small literal tables built inside the JVM.

``spark.createDataFrame`` on a Python list goes through Python worker
processes, and one literal per value costs a gateway call each. Parameter
tables (assumed populations, cohort definitions, load records, k-means
centres) are instead one JSON text literal parsed by ``from_json``, so no
Python runs on executors and the plan is built in a few calls.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _json_value(v):
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema``, evaluated in the JVM."""
    names = schema.fieldNames()
    text = json.dumps([{n: _json_value(v) for n, v in zip(names, row)} for row in rows])
    parsed = F.from_json(F.lit(text), T.ArrayType(schema), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    return spark.range(1).select(F.inline(parsed)).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )
