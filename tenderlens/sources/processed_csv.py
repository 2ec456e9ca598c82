"""Processed rows as UTF-8 CSV with a header, and reading them back.

Text is written losslessly: fields holding a comma, quote or line break are
quoted with doubled inner quotes, '' is an empty field and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.schemas import processed_schema

# Text values read as missing: the empty string and these tokens, case-sensitive.
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with ``df`` as header-led CSV part files, ``compression`` being a
    codec of Spark's CSV writer; readers tell it by the file names."""
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", "")
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read rows written by :func:`write_csv` from rows without nulls: empty text is ''."""
    df = _read(spark, path, schema)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in _text_columns(schema)})


def read_processed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read processed CSV as an analyst's reader does: blanks and missing tokens become null."""
    df = _read(spark, path, schema)
    return df.withColumns(
        {
            c: F.when(~F.col(c).isin(MISSING_TOKENS) & (F.col(c) != ""), F.col(c))
            for c in _text_columns(schema)
        }
    )


def header_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns that the header of an existing CSV folder names, in their order; those
    of processed rows have their types, any other is text."""
    types = {f.name: f.dataType for f in processed_schema().fields}
    names = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    return T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])
