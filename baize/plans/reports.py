"""Reports over the operational tables and the warehouse."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baize.functions.text import fold

DAY_MICROS = 24 * 3600 * 10**6


def _paid(status: str) -> Column:
    return fold(status) == "paid"


def table_occupancy(sessions: DataFrame) -> DataFrame:
    """How long each table is in use per calendar day, and how long by two sessions or more at once.

    A session takes its table from its start until just before its end.  Sessions without a table, a
    start or a later end are left out.  Starts and ends are put in order per table and day, and the
    number of sessions under way between two of them tells whether that time counts.
    """
    used = sessions.where("tablenumber is not null and endtime > starttime")
    last = F.to_date(F.col("endtime") - F.expr("interval 1 microsecond"))
    days = used.select("tablenumber", "starttime", "endtime", F.explode(F.sequence(F.to_date("starttime"), last)).alias("day"))

    def micros(time: str) -> Column:
        """Microseconds from the beginning of the day, within it."""
        since = F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col(time))
        return F.greatest(F.lit(0), F.least(F.lit(DAY_MICROS), since))

    marks = F.array(F.struct(micros("starttime").alias("at"), F.lit(1).alias("step")), F.struct(micros("endtime").alias("at"), F.lit(-1).alias("step")))
    marks = days.select("tablenumber", "day", F.inline(marks))
    # One row per moment: it may begin and end any number of sessions.
    moments = marks.groupBy("tablenumber", "day", "at").agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("begun"))
    order = Window.partitionBy("tablenumber", "day").orderBy("at")
    moments = moments.withColumn("under_way", F.sum("step").over(order)).withColumn("span", F.lead("at").over(order) - F.col("at"))

    def hours(least: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("under_way") >= least, F.col("span"))), F.lit(0)) / F.lit(3600e6)

    return moments.groupBy("tablenumber", "day").agg(
        F.sum("begun").alias("sessions"), hours(1).alias("occupied_hours"), hours(2).alias("double_booked_hours")
    )


def customer_retention(sessions: DataFrame) -> DataFrame:
    """How many customers of each first month come back in later months, and what they spend then.

    Sessions without a customer or a start are left out.
    """
    month = F.trunc("starttime", "month")
    # One row per customer and month, so that a frequent customer is no longer a large group.
    active = sessions.where("customerid is not null and starttime is not null").groupBy("customerid", month.alias("month")).agg(
        F.count("*").alias("sessions"), F.sum("amountbilled").alias("revenue")
    )
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerid")))
    counts = active.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count("*").alias("active"), F.sum("sessions").alias("sessions"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    # All of a cohort are active in its first month.
    size = F.first("active").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active", "sessions", "revenue")


def unpaid_sessions(sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Sessions whose paid payments do not cover the amount billed, with what is still due."""
    paid = payments.where(_paid("paymentstatus")).groupBy("sessionid").agg(F.sum("paymentamount").cast("decimal(22,2)").alias("paid"))
    billed = sessions.where("amountbilled is not null").select("sessionid", "customerid", "amountbilled")
    found = billed.join(paid, "sessionid", "left").withColumn("paid", F.coalesce("paid", F.lit(0).cast("decimal(22,2)")))
    return found.where("amountbilled > paid").withColumn("due", (F.col("amountbilled") - F.col("paid")).cast("decimal(22,2)"))


def revenue_by_month(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Session and payment revenue per month, table type and staff role.

    The two facts have different grains, so each is summed up apart before the sums are put together: a
    session with several payments counts once.  A payment counts in its own month.
    """
    tables = warehouse["dim_billiardtable"].select("table_key", "table_type")
    staff = warehouse["dim_staff"].select("staff_key", "staff_role")
    sessions = warehouse["fact_session"].join(tables, "table_key").join(staff, "staff_key")
    paid = warehouse["fact_payment"].where(_paid("payment_status"))
    payments = paid.join(sessions.select("session_key", "table_type", "staff_role"), "session_key")
    parts = []
    for rows, date, amount, count, revenue in [
        (sessions, "start_date_key", "amount_billed", "sessions", "session_revenue"),
        (payments, "payment_date_key", "payment_amount", "payments", "payment_revenue"),
    ]:
        month = (F.floor(F.col(date) / 100)).cast("int").alias("month")
        parts.append(rows.groupBy(month, "table_type", "staff_role").agg(F.count("*").alias(count), F.sum(amount).alias(revenue)))
    # A union, since null months, types and roles are groups of their own.
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("month", "table_type", "staff_role")
    sums = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sessions", "session_revenue", "payments", "payment_revenue")])
    return sums.select(
        F.floor(F.col("month") / 100).cast("int").alias("cal_year"), (F.col("month") % 100).cast("int").alias("cal_month"), "table_type", "staff_role",
        *[F.col(c).cast("decimal(22,2)" if "revenue" in c else "bigint").alias(c) for c in ("sessions", "session_revenue", "payments", "payment_revenue")],
    )


def sold_together(links: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sets of two or more services that at least one of ``one_in`` sessions has, with their lift: how
    many times as often they occur together as chance would have it."""
    baskets = links.groupBy("sessionid").agg(F.collect_set("serviceid").alias("items"))
    total = baskets.count()
    # Half a session less than needed, since the share is rounded; the exact condition follows.
    least = max(-(-total // one_in) - 0.5, 0) / max(total, 1)
    sets = FPGrowth(minSupport=least).fit(baskets).freqItemsets.where(F.col("freq") * one_in >= total)
    sets = sets.select(F.array_sort("items").alias("services"), F.col("freq").alias("sessions"))
    single = sets.where(F.size("services") == 1).select(F.col("services")[0].alias("service"), (F.col("sessions") / total).alias("alone"))
    members = sets.where(F.size("services") > 1).withColumn("service", F.explode("services")).join(single, "service")
    share = F.col("sessions") / F.lit(total)
    return members.groupBy("services", "sessions").agg(F.product("alone").alias("chance")).select(
        "services", "sessions", share.alias("share"), (share / F.col("chance")).alias("lift")
    )
