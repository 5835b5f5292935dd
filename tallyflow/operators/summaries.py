"""Quantiles of any span of days from small stored summaries instead of the counts.

A summary holds how often each volume occurred at one site on one day. It has
at most as many entries as the day has quarter hours, and summaries of several
days add up, so the quantiles of a span are exact.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.labels import event_date, month_label
from tallyflow.sources.store import MONTH_COLUMN, read_current, replace_table

SUMMARIES = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("volumes", T.ArrayType(T.StructType(
            [T.StructField("volume", T.LongType()), T.StructField("rows", T.LongType())]
        ))),
        T.StructField(MONTH_COLUMN, T.StringType()),
    ]
)


def summarise_days(flow: DataFrame) -> DataFrame:
    """How often each volume occurred per site and day. Intervals without a volume are left out.

    Columns: site_id, date, volumes (array of volume and rows), month.
    """
    dated = flow.filter("volume IS NOT NULL").groupBy(
        "site_id", event_date("epoch_s").alias("date"), month_label("epoch_s").alias(MONTH_COLUMN), "volume"
    ).agg(F.count("*").alias("rows"))
    days = dated.groupBy("site_id", "date", MONTH_COLUMN).agg(F.collect_list(F.struct("volume", "rows")).alias("volumes"))
    return days.select(*SUMMARIES.fieldNames())


def write_summaries(flow: DataFrame, path: str) -> None:
    """Replace the summaries stored at ``path``, in one folder per month."""
    replace_table(summarise_days(flow).hint("rebalance", MONTH_COLUMN), path, MONTH_COLUMN)


def read_summaries(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """The stored summaries from ``first_day`` to ``last_day`` (``yyyy-mm-dd``), both included.

    Only the folders of the months between them are read.
    """
    first, last = datetime.date.fromisoformat(first_day), datetime.date.fromisoformat(last_day)
    months = F.col(MONTH_COLUMN).between(f"{first:%Y-%m}", f"{last:%Y-%m}")
    return read_current(spark, path, SUMMARIES).filter(months & F.col("date").between(F.lit(first), F.lit(last)))


def volume_quantiles(summaries: DataFrame) -> DataFrame:
    """Each site's median and 90th percentile volume over all given days.

    A quantile is the smallest volume that at least that share of the
    intervals does not exceed. The window runs over a site's distinct volumes.

    Columns: site_id, rows, p50, p90.
    """
    volumes = summaries.select("site_id", F.inline("volumes")).groupBy("site_id", "volume").agg(F.sum("rows").alias("rows"))
    upward = Window.partitionBy("site_id").orderBy("volume")
    ranked = volumes.select("site_id", "volume", "rows", F.sum("rows").over(upward).alias("upto"), F.sum("rows").over(Window.partitionBy("site_id")).alias("all"))
    return ranked.groupBy("site_id").agg(
        F.sum("rows").alias("rows"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("volume"))).alias("p50"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all") * 9, F.col("volume"))).alias("p90"),
    )
