"""How often each extracted field is filled, crawl by crawl.

A share that falls from one crawl to the next shows that the portal's page layout has
changed and extraction misses the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.text import strip_unicode

BID_TEXTS = ["title", "quantity", "buyer", "start_date", "end_date", "bid_url", "numeric_id"]
RESULT_TEXTS = ["winner_name", "winner_price", "result_date"]
QUOTE_TEXTS = ["vendor_price", "vendor_rank", "status_flag"]


def _filled(text: Column) -> Column:
    return F.coalesce(strip_unicode(text) != "", F.lit(False))


def extraction_drift(records: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per crawl and field: its values, how many are filled, and the change of that
    share since the nearest earlier crawl that has values for the field.

    ``records``: the nested records with their bid fields as columns. ``crawls``: crawl_id
    and ``started``, by which crawls are ordered; one without records has no values.
    """
    one, has_result = F.lit(1), F.col("result").isNotNull()
    quotes = F.coalesce("evaluations", F.array())
    values = {name: (one, _filled(F.col(name)).cast("int")) for name in BID_TEXTS}
    values["result"] = one, has_result.cast("int")
    values["evaluations"] = one, (F.size(quotes) > 0).cast("int")
    for name in RESULT_TEXTS:
        values[name] = has_result.cast("int"), (has_result & _filled(F.col("result")[name])).cast("int")
    for name in QUOTE_TEXTS:
        values[name] = F.size(quotes), F.size(F.filter(quotes[name], _filled))
    counted = records.groupBy("crawl_id").agg(
        *[F.struct(F.sum(total).alias("total"), F.sum(filled).alias("filled")).alias(name) for name, (total, filled) in values.items()]
    )
    fields = F.array(*[
        F.struct(F.lit(name).alias("field"), *[F.coalesce(F.col(name)[c], F.lit(0)).alias(c) for c in ("total", "filled")])
        for name in values
    ])
    earlier = Window.partitionBy("field").orderBy("started").rowsBetween(Window.unboundedPreceding, -1)
    return (
        crawls.join(counted, "crawl_id", "left")
        .select("crawl_id", "started", F.inline(fields))
        .withColumn("fill_share", F.try_divide("filled", "total"))
        .withColumn("previous_share", F.last("fill_share", ignorenulls=True).over(earlier))
        .select("crawl_id", "field", "total", "filled", "fill_share", "previous_share", (F.col("fill_share") - F.col("previous_share")).alias("change"))
    )
