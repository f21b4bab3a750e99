"""Customer operators: customer 360, insights and their rollups.

Services and tickets are each aggregated per customer before they meet the
customer table, so the services-by-tickets product is never built. The
"joined" mode reproduces the counts that product would give, from the same
aggregates: a customer with s services and t tickets has s1 = max(s, 1)
service-side and t1 = max(t, 1) ticket-side rows in the product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ossmill.config import as_of_date
from ossmill.functions import rules

C360_COLUMNS = (
    "customer_id",
    "customer_name",
    "account_type",
    "service_count",
    "active_services",
    "ticket_count",
    "critical_tickets",
    "last_ticket_date",
    "customer_health",
)

INSIGHT_COLUMNS = (
    "customer_id",
    "customer_name",
    "account_type",
    "customer_health",
    "churn_risk_score",
    "upsell_opportunity",
    "total_monthly_revenue",
    "total_services",
    "total_active_services",
    "avg_monthly_revenue",
    "top_service_rank",
    "customer_lifetime_value",
)

COUNT_MODES = ("true", "joined")


def service_stats(services: DataFrame) -> DataFrame:
    """Per customer: service rows, ACTIVE ones, price sum, distinct and non-NULL price counts."""
    return (
        services.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("s"),
            F.count_if(F.col("service_status") == "ACTIVE").alias("a"),
            F.sum("service_price").alias("price_sum"),
            F.count("service_price").alias("priced"),
            F.count_distinct("service_price").alias("distinct_prices"),
        )
    )


def ticket_stats(tickets: DataFrame) -> DataFrame:
    """Per customer: ticket rows, CRITICAL ones and the latest created_date."""
    return (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("t"),
            F.count_if(F.col("severity") == "CRITICAL").alias("c"),
            F.max("created_date").alias("last_ticket_date"),
        )
    )


def customer_activity(customers: DataFrame, services: DataFrame, tickets: DataFrame) -> DataFrame:
    """Customers with their service and ticket aggregates (zeros when none)."""
    base = customers.select("customer_id", "customer_name", "account_type")
    j = base.join(service_stats(services), "customer_id", "left").join(
        ticket_stats(tickets), "customer_id", "left"
    )
    for c in ("s", "a", "priced", "distinct_prices", "t", "c"):
        j = j.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return j.withColumn("s1", F.greatest("s", F.lit(1))).withColumn("t1", F.greatest("t", F.lit(1)))


def _counts(mode: str) -> dict:
    if mode not in COUNT_MODES:
        raise ValueError(f"counts must be one of {COUNT_MODES}, not {mode!r}")
    if mode == "true":
        return {
            "service_count": F.col("s"),
            "active_services": F.col("a"),
            "ticket_count": F.col("t"),
            "critical_tickets": F.col("c"),
        }
    return {
        "service_count": F.col("s") * F.col("t1"),
        "active_services": F.col("a") * F.col("t1"),
        "ticket_count": F.col("t") * F.col("s1"),
        "critical_tickets": F.col("c") * F.col("s1"),
    }


def _with_counts(activity: DataFrame, mode: str) -> DataFrame:
    counts = _counts(mode)
    out = activity
    for name, expr in counts.items():
        out = out.withColumn(name, expr.cast("long"))
    return out.withColumn(
        "customer_health", rules.customer_health(F.col("critical_tickets"), F.col("ticket_count"))
    )


def customer_360(
    customers: DataFrame, services: DataFrame, tickets: DataFrame, counts: str = "true"
) -> DataFrame:
    """Per customer: service and ticket counts, last ticket date and a health label.

    ``counts="true"`` counts rows; ``counts="joined"`` gives the counts of
    grouping the customers-services-tickets left join.
    """
    return _with_counts(customer_activity(customers, services, tickets), counts).select(*C360_COLUMNS)


def customer_insights(
    customers: DataFrame,
    services: DataFrame,
    tickets: DataFrame,
    as_of: dt.datetime | str | None = None,
    counts: str = "true",
) -> DataFrame:
    """Per customer: revenue, churn risk, upsell opportunity, service rank and lifetime value.

    Each service's monthly revenue is its price times the customer's active
    count A, so the customer's distinct revenue values are its distinct
    prices (all one value when A is 0), NULL prices counting as one more; that
    is the highest dense rank by revenue, computed here without a window.
    """
    act = _with_counts(customer_activity(customers, services, tickets), counts)
    A = F.col("active_services")
    S = F.col("service_count")
    P = F.col("price_sum")
    fan = F.lit(1) if counts == "true" else F.col("t1")
    rows = F.lit(1) if counts == "true" else F.col("s1") * F.col("t1")
    days = F.datediff(F.lit(as_of_date(as_of)), F.col("last_ticket_date"))
    churn = rules.churn_risk_score(F.col("critical_tickets"), days, A)
    revenue = (P * A * fan).cast("decimal(38,2)")
    distinct_revenue = F.when(A == 0, F.when(F.col("priced") > 0, F.lit(1)).otherwise(F.lit(0))).otherwise(
        F.col("distinct_prices")
    )
    has_null_price = F.when(F.col("s") > F.col("priced"), F.lit(1)).otherwise(F.lit(0))
    rank = F.when(F.col("s") == 0, F.lit(1)).otherwise(distinct_revenue + has_null_price)
    out = act.select(
        "customer_id",
        "customer_name",
        "account_type",
        "customer_health",
        churn.alias("churn_risk_score"),
        rules.upsell_opportunity(F.col("customer_health"), A).alias("upsell_opportunity"),
        revenue.alias("total_monthly_revenue"),
        (S * rows).cast("long").alias("total_services"),
        (A * rows).cast("long").alias("total_active_services"),
        (F.col("price_sum").cast("double") / F.col("priced") * A).alias("avg_monthly_revenue"),
        rank.cast("int").alias("top_service_rank"),
    )
    return out.withColumn(
        "customer_lifetime_value",
        rules.customer_lifetime_value(F.col("total_monthly_revenue"), F.col("churn_risk_score")),
    ).select(*INSIGHT_COLUMNS)


def service_revenue_rank(services: DataFrame, c360: DataFrame) -> DataFrame:
    """Per service: monthly revenue (price x the customer's active count) and
    its dense rank within the customer, highest first, NULL last.

    The rank is computed over the distinct (customer, revenue) values, which
    are few per customer, and joined back, so a customer with very many
    services does not become one window task.
    """
    active = c360.select("customer_id", "active_services")
    s = services.where(F.col("customer_id").isNotNull()).join(active, "customer_id")
    s = s.withColumn("monthly_revenue", (F.col("service_price") * F.col("active_services")).cast("decimal(38,2)"))
    values = s.select(F.col("customer_id").alias("__c"), F.col("monthly_revenue").alias("__r")).distinct()
    w = Window.partitionBy("__c").orderBy(F.desc_nulls_last("__r"))
    ranks = values.withColumn("service_rank", F.dense_rank().over(w).cast("int"))
    cond = (F.col("customer_id") == F.col("__c")) & F.col("monthly_revenue").eqNullSafe(F.col("__r"))
    return s.join(ranks, cond).select("service_id", "customer_id", "service_price", "monthly_revenue", "service_rank")


def customer_ticket_top(c360: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most critical tickets per account type."""
    w = Window.partitionBy("account_type").orderBy(
        F.desc("critical_tickets"), F.desc("ticket_count"), F.asc("customer_id")
    )
    return (
        c360.withColumn("ticket_rank", F.row_number().over(w))
        .where(F.col("ticket_rank") <= k)
        .select("account_type", "ticket_rank", "customer_id", "critical_tickets", "ticket_count")
    )


def revenue_rollup(insights: DataFrame) -> DataFrame:
    """Revenue by account type and churn risk with subtotals and a grand total."""
    g = insights.rollup("account_type", "churn_risk_score").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_monthly_revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("customer_lifetime_value").cast("decimal(38,2)").alias("clv"),
    )
    level = F.when(F.col("__gid") == 0, "DETAIL").when(F.col("__gid") == 1, "ACCOUNT_TYPE").otherwise("TOTAL")
    return g.select(level.alias("level"), "account_type", "churn_risk_score", "customers", "revenue", "clv")


def churn_upsell_cube(insights: DataFrame) -> DataFrame:
    """Customer counts over every grouping of health, churn and upsell labels."""
    return insights.cube("customer_health", "churn_risk_score", "upsell_opportunity").agg(
        F.grouping_id().cast("int").alias("grouping_mask"), F.count(F.lit(1)).alias("customers")
    ).select("customer_health", "churn_risk_score", "upsell_opportunity", "grouping_mask", "customers")


def ticket_volume_forecast(
    tickets: DataFrame, as_of: dt.datetime | str | None = None, horizon_days: int = 14, history_weeks: int = 8
) -> DataFrame:
    """Forecast daily ticket counts per severity for the next ``horizon_days``.

    Seasonal mean: the forecast for a day is the mean count on the same
    weekday over the last ``history_weeks`` weeks before as_of (missing days
    count as zero). A severity seen only before that is forecast as zero.
    Tickets dated after as_of are mis-keyed and left out.
    """
    end = as_of_date(as_of)
    start = end - dt.timedelta(weeks=history_weeks)
    past = tickets.where(F.col("created_date") < F.lit(end))
    hist = past.where(F.col("created_date") >= F.lit(start))
    per_weekday = hist.groupBy("severity", F.dayofweek("created_date").alias("dow")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    days = F.explode(F.sequence(F.lit(end), F.lit(end + dt.timedelta(days=horizon_days - 1))))
    severities = past.select("severity").distinct().select("severity", days.alias("forecast_date"))
    plan = severities.withColumn("dow", F.dayofweek("forecast_date"))
    hist_counts = per_weekday.select(F.col("severity").alias("__sev"), F.col("dow").alias("__dow"), "tickets")
    match = F.col("severity").eqNullSafe(F.col("__sev")) & (F.col("dow") == F.col("__dow"))
    return plan.join(hist_counts, match, "left").select(
        "severity",
        "forecast_date",
        (F.coalesce("tickets", F.lit(0)) / F.lit(float(history_weeks))).alias("expected_tickets"),
        F.lit(history_weeks * 7).alias("history_days"),
    )
