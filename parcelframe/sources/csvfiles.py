"""Exchange of tables as CSV files that spreadsheets open correctly and that lose nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BYTE_ORDER_MARK = "﻿"
# Null is an empty field, empty text a quoted one; quotes are doubled, backslashes are plain text.
FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# What the reader puts in for an empty field, to tell it from quoted empty text.
NULL_MARK = "\ue000null\ue000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 files that begin with a byte order mark and a header line. ``path`` must not exist.

    Every file begins with its header, so the mark is put before the first column name.
    """
    first, *others = df.columns
    df.toDF(BYTE_ORDER_MARK + first, *others).write.options(**FORMAT, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such files with declared types; text columns keep every character as written."""
    return spark.read.schema(schema).options(**FORMAT, nullValue=NULL_MARK, emptyValue="", multiLine=True, mode="FAILFAST").csv(path)
