"""The summary report as one JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.schemas import REPORT_TYPE


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the one report row as a JSON object.

    Keys keep the report's order, map entries keep their order, a null
    ``anomalies`` is left out and non-ASCII text is written unescaped.
    """
    cols = [c for c in REPORT_TYPE.fieldNames() if c in report.columns]
    report.select(F.to_json(F.struct(*cols)).alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written report back into the report schema."""
    return spark.read.schema(REPORT_TYPE).option("mode", "FAILFAST").json(path)
