"""What was known when: daily facts as a log of changes by export time.

A later export can restate days that a report already covered.  The log holds, for each
offer and day, by how much the rounded daily sum changed with each export.  Adding up the
changes until a moment gives the facts as they stood then, rounding included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolens.config import ACTIVITY_DATE, METRICS, OFFER_ID, REPORT_METRICS
from promolens.operators.facts import rounded
from promolens.operators.requests import REQ, fact_days

KNOWN_AT = "known_at"
LOG_VALUES = (*REPORT_METRICS, "new_facts")
RESTATEMENT_COLUMNS = (REQ, "metric", "value_then", "value_now", "delta", "restated")


def change_log(rows: DataFrame, exported_at: str = "exported_at") -> DataFrame:
    """Per offer, valid day and export time: the change of each rounded metric, and `new_facts`.

    `new_facts` is 1 with the first export that reports the day, else 0.  `rows` are canonical
    rows with their export time; rows without one count as known from the start.
    """
    known_at = F.coalesce(F.col(exported_at), F.lit("0001-01-01").cast("timestamp_ntz")).alias(KNOWN_AT)
    valid = rows.where(F.col(ACTIVITY_DATE).isNotNull())
    sums = valid.groupBy(OFFER_ID, ACTIVITY_DATE, known_at).agg(*[F.sum(m).alias(m) for m in METRICS])
    in_order = Window.partitionBy(OFFER_ID, ACTIVITY_DATE).orderBy(KNOWN_AT)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stood = sums.select(
        OFFER_ID, ACTIVITY_DATE, KNOWN_AT,
        *[rounded(F.sum(m).over(so_far)).alias(m) for m in METRICS],
        (F.row_number().over(in_order) == 1).cast("long").alias("new_facts"),
    )
    changed = {m: F.col(m) - F.coalesce(F.lag(m).over(in_order), F.lit(0)) for m in METRICS}
    return stood.withColumns(changed)


def _then_and_now(log_rows: DataFrame) -> DataFrame:
    """Per request: every log value summed over the changes known when it was submitted, and over all."""
    known = F.col(KNOWN_AT) <= F.col("requested_at")
    return log_rows.groupBy(REQ).agg(
        *[F.sum(F.when(known, F.col(v))).alias(f"{v}_then") for v in LOG_VALUES],
        *[F.sum(v).alias(f"{v}_now") for v in LOG_VALUES],
    )


def selected_totals(log: DataFrame, requests: DataFrame, chosen: DataFrame) -> DataFrame:
    """Totals then and now of the requests that name offers, from those offers' changes.

    `chosen` has a row for each request and named offer.
    """
    asked = requests.where(~F.col("selects_all")).select(REQ, "requested_at", "start_date", "end_date")
    of_offer = log.join(asked.join(chosen, REQ), OFFER_ID)
    return _then_and_now(of_offer.where(F.col(ACTIVITY_DATE).between(F.col("start_date"), F.col("end_date"))))


def overall_totals(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Totals then and now of the requests over all offers.

    Changes are added up per day and export time first.  A request looks up each day of its
    period: within a day, requests and exports are put in order of time, and a request reads
    the running totals that stand before it.  So the work grows with requests and exports, not
    with their product.
    """
    per_export = log.groupBy(ACTIVITY_DATE, KNOWN_AT).agg(*[F.sum(v).alias(v) for v in LOG_VALUES])
    days = per_export.groupBy(ACTIVITY_DATE).agg(*[F.sum(v).alias(f"{v}_now") for v in LOG_VALUES])
    # Only days with facts are looked up, so a period of centuries costs no more than the data's own span.
    known_days = F.lit(fact_days(per_export)).cast("array<date>")
    inside = F.filter(known_days, lambda d: d.between(F.col("start_date"), F.col("end_date")))
    asked = requests.where("selects_all").select(REQ, F.col("requested_at").alias(KNOWN_AT), F.explode(inside).alias(ACTIVITY_DATE))
    # At one and the same time, an export comes before a request.
    so_far = Window.partitionBy(ACTIVITY_DATE).orderBy(KNOWN_AT, F.col(REQ).asc_nulls_first())
    both = per_export.unionByName(asked, allowMissingColumns=True)
    stood = both.select(
        REQ, ACTIVITY_DATE,
        *[F.sum(v).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{v}_then") for v in LOG_VALUES],
    )
    return stood.where(F.col(REQ).isNotNull()).join(days, ACTIVITY_DATE).groupBy(REQ).agg(
        *[F.sum(f"{v}_{when}").alias(f"{v}_{when}") for when in ("then", "now") for v in LOG_VALUES]
    )


def restatements(totals: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and metric: the value then and now, their difference and whether they differ.

    A value is null where no fact counted.
    """
    def value(metric: str, when: str):
        return F.when(F.col(f"new_facts_{when}") > 0, F.col(f"{metric}_{when}"))

    items = F.array(*[
        F.struct(F.lit(m).alias("metric"), value(m, "then").alias("value_then"), value(m, "now").alias("value_now"))
        for m in REPORT_METRICS
    ])
    spread = requests.select(REQ).join(totals, REQ, "left").select(REQ, F.inline(items))
    return spread.select(
        REQ, "metric", "value_then", "value_now",
        (F.col("value_now") - F.col("value_then")).alias("delta"),
        (~F.col("value_then").eqNullSafe(F.col("value_now"))).alias("restated"),
    )
