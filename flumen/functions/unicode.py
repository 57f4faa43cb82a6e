"""Unicode normalization, the one text step Spark SQL has no function for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Text made only of ASCII characters is already in every normalization form.
ASCII_ONLY = r"\A[\x00-\x7F]*\z"


def nfc(text: Column) -> Column:
    """``text`` in normalization form NFC (Arrow-batched; null stays null)."""
    return _nfc(text)


def nfc_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """``df`` with ``col`` in NFC, sending only non-ASCII text through Python.

    The Arrow-batched UDF gets null in place of ASCII text, which stays as it
    is, so one scan serves both.
    """
    mixed = F.when(~F.col(col).rlike(ASCII_ONLY), F.col(col))
    return df.withColumn(col, F.coalesce(nfc(mixed), F.col(col)))
