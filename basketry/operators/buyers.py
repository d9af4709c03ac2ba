"""What buyers do over time: recency, frequency and spend scores, and monthly movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.quantiles import order_statistics
from basketry.schema import AMOUNT, ITEM, TS, USER
from basketry.session import materialize


def rfm_scores(lines: DataFrame, user: str = USER, ts: str = TS, amount: str = AMOUNT, scores: int = 5) -> DataFrame:
    """Each buyer's days since the last purchase, purchase days and spend, scored from 1 to ``scores``.

    A score is the share of buyers who are no better, in steps of ``1 / scores``
    rounded up, so equal values share a score and the best value gets the highest.
    A buyer reaches a step exactly when their value reaches the one at the step's
    rank; those few ranks are selected from the buyer table, which is never sorted
    as a whole. Lines without a buyer or a time are left out.
    """
    day = F.to_date(ts)
    bought = lines.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
    buyers = materialize(
        bought.groupBy(user).agg(
            F.max(day).alias("last_day"), F.count_distinct(day).alias("purchase_days"), F.round(F.sum(amount), 2).alias(AMOUNT)
        ),
        "buyer-activity",
    )
    count, latest = buyers.agg(F.count(F.lit(1)), F.max("last_day")).first()
    recency = F.datediff(F.lit(latest).cast("date"), "last_day").cast("bigint")
    ranks = [(step * count // scores,) * 2 for step in range(1, scores)] if count else []

    def score(value):
        cuts = order_statistics(buyers.select(value.cast("double").alias("value")), "value", ranks, count)
        return sum((F.when(value >= F.lit(cut), 1).otherwise(0) for (cut,) in cuts), F.lit(1)).cast("bigint")

    return buyers.select(
        user, recency.alias("recency_days"), "purchase_days", AMOUNT,
        score(-recency).alias("recency_score"), score(F.col("purchase_days")).alias("frequency_score"), score(F.col(AMOUNT)).alias("spend_score"),
    )


def monthly_flow(lines: DataFrame, user: str = USER, ts: str = TS) -> DataFrame:
    """Per calendar month from the first to the last: buyers who were active, new,
    retained from the month before, returned after a pause, and lost since the month before."""
    active = lines.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).select(user, F.trunc(F.to_date(ts), "month").alias("month")).distinct()
    own = Window.partitionBy(user).orderBy("month")
    seen = active.select("month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after"))
    following, preceding = F.add_months("month", 1), F.add_months("month", -1)
    left = F.col("after").isNull() | (F.col("after") > following)
    # One row per buyer and active month, and one in the month after the buyer went.
    moves = seen.select(F.explode(F.array(
        F.struct("month", F.when(F.col("before").isNull(), "new").when(F.col("before") == preceding, "retained").otherwise("returned").alias("move")),
        F.struct(F.when(left, following).alias("month"), F.lit("lost").alias("move")),
    )).alias("m")).select("m.*")
    counts = moves.where("month is not null").groupBy("month").agg(
        F.count_if(F.col("move") != "lost").alias("active_buyers"),
        *(F.count_if(F.col("move") == move).alias(f"{move}_buyers") for move in ("new", "retained", "returned", "lost")),
    )
    months = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = months.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    return months.join(counts, "month", "left").na.fill(0)


def month_features(lines: DataFrame, user: str = USER, item: str = ITEM, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """One row per buyer and month, from the buyer's first month to the last of all, with what
    was known by then and whether the buyer bought in the next month.

    ``items_12_months`` counts distinct items without keeping sets: a purchase holds its item
    for twelve months or until the item is bought again, so months only add up the items
    that come and go. Windows run over at most one row per buyer and month.
    """
    number = F.year(ts) * 12 + F.month(ts) - 1
    latest = lines.agg(F.max(number)).first()[0]
    bought = lines.groupBy(user, item, number.alias("m")).agg(F.sum(amount).alias("a"))
    again = F.lead("m").over(Window.partitionBy(user, item).orderBy("m"))
    held = bought.withColumn("until", F.least(F.col("m") + 12, again))
    comes = F.struct(F.col("m").alias("month_no"), F.col("a").alias("amount"), F.lit(1).alias("active"), F.lit(1).alias("items"))
    goes = F.struct(F.col("until").alias("month_no"), F.lit(0.0).alias("amount"), F.lit(0).alias("active"), F.lit(-1).alias("items"))
    events = held.select(user, F.inline(F.array(comes, goes))).where(F.col("month_no") <= F.lit(latest))
    monthly = events.groupBy(user, "month_no").agg(F.sum("amount").alias("amount"), F.max("active").alias("active"), F.sum("items").alias("items"))

    own = Window.partitionBy(user).orderBy("month_no")
    known = monthly.select(
        user, "month_no", "amount", "active",
        F.sum("active").over(own).alias("active_months"),
        F.sum("items").over(own).alias("items_12_months"),
        F.max(F.when(F.col("active") == 1, F.col("month_no"))).over(own).alias("last_active"),
        F.coalesce(F.lead("month_no").over(own) - 1, F.lit(latest)).alias("through"),
    )
    # What is known stays so until the next event; the months up to it repeat the row.
    filled = known.withColumn("at", F.explode(F.sequence("month_no", "through")))
    event = F.col("at") == F.col("month_no")
    by_month = Window.partitionBy(user).orderBy("at")
    return filled.select(
        user,
        F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        "active_months",
        (F.col("at") - F.col("last_active")).cast("bigint").alias("months_since_purchase"),
        F.round(F.sum(F.when(event, F.col("amount")).otherwise(0.0)).over(by_month.rowsBetween(-2, 0)), 2).alias("amount_3_months"),
        "items_12_months",
        F.lead(event & (F.col("active") == 1)).over(by_month).alias("bought_next_month"),
    )
