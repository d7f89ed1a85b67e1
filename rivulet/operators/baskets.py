"""What invoices tell about items and customers: items bought together,
customer scores and demand forecasts.

A redelivered invoice counts once everywhere here, see :func:`once_per_invoice`.
"""

from __future__ import annotations

import datetime as dt
from statistics import fmean, variance

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.timefmt import ts_to_millis
from rivulet.operators.scan import Running, running
from rivulet.session import work_root

DAYS_AHEAD = 7


def once_per_invoice(invoices: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` of each invoice's first delivery (lowest ``seq``). Rows
    without an invoice number are invoices of their own."""
    record = F.struct(*[c.alias(name) for name, c in columns.items()])
    alone = F.when(F.col("InvoiceNumber").isNull(), F.col("seq"))
    return invoices.groupBy("InvoiceNumber", alone).agg(F.min_by(record, "seq").alias("first")).select("first.*")


def bought_together(invoices: DataFrame, k: int = 5) -> DataFrame:
    """``item_code, rank, other_code, together, share``: the ``k`` items most often
    on the same invoice as each item, and the share of the item's invoices.

    Each invoice gives every pair of its items once, in code order, and each item
    with itself, which counts the item's invoices in the same aggregation.
    """
    codes = F.array_sort(F.array_distinct(F.array_compact(F.col("InvoiceLineItems.ItemCode"))))
    baskets = once_per_invoice(invoices, codes=codes)
    firsts = baskets.select("codes", F.posexplode("codes").alias("pos", "a"))
    pairs = firsts.select("a", F.explode(F.slice("codes", F.col("pos") + 1, F.size("codes"))).alias("b"))
    work_root(invoices.sparkSession)
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")).checkpoint()

    bought = counts.where(F.col("a") == F.col("b")).select(F.col("a").alias("item_code"), F.col("together").alias("_invoices"))
    both = F.array(F.struct(F.col("a").alias("item_code"), F.col("b").alias("other_code")),
                   F.struct(F.col("b").alias("item_code"), F.col("a").alias("other_code")))
    others = counts.where(F.col("a") != F.col("b")).select("together", F.inline(both))
    best = Window.partitionBy("item_code").orderBy(F.desc("together"), "other_code")
    top = others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(bought, "item_code").select(
        "item_code", "rank", "other_code", "together", (F.col("together") / F.col("_invoices")).alias("share"))


def _fifths(rows: DataFrame, measure: str, n: int) -> Column:
    """Score from 1 to 5: one more for each fifth of the ``n`` rows that has a
    strictly lower ``measure``. Only the four values where the score rises leave
    the cluster."""
    values = rows.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running(values, [], [measure], [Running("_below", "sum", F.col("_n"))], inclusive=False)
    rises = ranked.agg(*[F.min(F.when(5 * F.col("_below") >= k * n, F.col(measure))) for k in range(1, 5)]).first()
    score = F.lit(1)
    for value in rises:
        if value is not None:
            score = score + F.when(F.col(measure) >= F.lit(value), 1).otherwise(0)
    return score.cast("int")


def customer_scores(invoices: DataFrame) -> DataFrame:
    """``card, last_purchase, invoices, spend, recency, frequency, monetary``: the
    scores run from 1 to 5, and 5 is the latest, most frequent or highest."""
    bought = F.coalesce(F.col("CreatedTime"), ts_to_millis(F.col("ts")))
    counted = once_per_invoice(invoices, card=F.col("CustomerCardNo"), bought=bought, amount=F.col("TotalAmount"))
    spend = F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2)
    work_root(invoices.sparkSession)
    cards = counted.where(F.col("card").isNotNull()).groupBy("card").agg(
        F.max("bought").alias("bought"), F.count(F.lit(1)).alias("invoices"), spend.alias("spend")).checkpoint()
    n = cards.count()
    return cards.select(
        "card", F.timestamp_millis("bought").alias("last_purchase"), "invoices", "spend",
        _fifths(cards, "bought", n).alias("recency"), _fifths(cards, "invoices", n).alias("frequency"),
        _fifths(cards, "spend", n).alias("monetary"))


def daily_sales(invoices: DataFrame) -> DataFrame:
    """``item_code, day, units`` by UTC day of arrival. Each day with an invoice
    also has a row without an item code, so that no day goes missing."""
    sold = F.arrays_zip(F.col("InvoiceLineItems.ItemCode").alias("code"), F.col("InvoiceLineItems.ItemQty").alias("qty"))
    lines = once_per_invoice(invoices, day=F.to_date("ts"), sold=F.concat(F.coalesce(sold, F.array()), F.array(
        F.struct(F.lit(None).cast("string").alias("code"), F.lit(None).cast("int").alias("qty")))))
    return lines.select("day", F.inline("sold")).groupBy(F.col("code").alias("item_code"), "day").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("units"))


def weekday_factors(totals: list[float], first: dt.date) -> list[float]:
    """How many times the mean each weekday sells (Monday first), from the total
    of every day since ``first``. The factors are drawn towards 1 as far as the
    weekdays differ no more than chance makes them, so that a business without a
    weekly rhythm gets none."""
    days: list[list[float]] = [[] for _ in range(7)]
    for i, total in enumerate(totals):
        days[(first.weekday() + i) % 7].append(total)
    mean = fmean(totals) if totals else 0.0
    if mean <= 0 or min(map(len, days)) < 2:
        return [1.0] * 7
    means = [fmean(d) for d in days]
    chance = fmean([variance(d) / len(d) for d in days])
    between = variance(means)
    trust = max(0.0, 1.0 - chance / between) if between > 0 else 0.0
    return [1.0 + trust * (m / mean - 1.0) for m in means]


def forecast_units(sales: DataFrame, first: dt.date, last: dt.date, days: int = DAYS_AHEAD) -> DataFrame:
    """``item_code, day, forecast`` for the ``days`` after ``last``: an item's mean
    daily units since ``first`` times the weekday's factor. ``sales`` has the rows of
    :func:`daily_sales`; later ones than ``last`` aren't looked at."""
    known = sales.where(F.col("day") <= F.lit(last))
    length = max((last - first).days + 1, 0)
    of_day = {r["day"]: float(r["units"]) for r in known.groupBy("day").agg(F.sum("units").alias("units")).collect()}
    factors = weekday_factors([of_day.get(first + dt.timedelta(i), 0.0) for i in range(length)], first)
    ahead = [last + dt.timedelta(i + 1) for i in range(days)]
    steps = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(factors[d.weekday()]).alias("factor")) for d in ahead])
    items = known.where(F.col("item_code").isNotNull()).groupBy("item_code").agg((F.sum("units") / F.lit(max(length, 1))).alias("mean"))
    return items.select("item_code", "mean", F.inline(steps)).select(
        "item_code", "day", F.greatest(F.col("mean") * F.col("factor"), F.lit(0.0)).alias("forecast"))


def item_demand(invoices: DataFrame, days: int = DAYS_AHEAD) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``item_code, day, forecast, sold`` for the latest ``days``, forecast
    from the days before them only, and ``item_code, day, forecast`` for the days
    to come. Both are empty without invoices."""
    work_root(invoices.sparkSession)
    sales = daily_sales(invoices).checkpoint()
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    if last is None:
        first = last = dt.date(1970, 1, 1) + dt.timedelta(days)
    tested = forecast_units(sales, first, last - dt.timedelta(days), days)
    proof = tested.join(sales, ["item_code", "day"], "left").select(
        "item_code", "day", "forecast", F.coalesce("units", F.lit(0)).cast("long").alias("sold"))
    return proof, forecast_units(sales, first, last, days)
