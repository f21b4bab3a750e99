"""Business rules as ``Column -> Column`` functions.

Each rule is a CASE chain: the first matching branch wins and a NULL
condition does not match. Thresholds default to the operating values and can
be overridden per call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# alarm_type values that belong to each event category.
CONNECTIVITY_TYPES = ("LINK_DOWN", "INTERFACE_DOWN")
PERFORMANCE_TYPES = ("CPU_UTILIZATION", "MEMORY_UTILIZATION")
SECURITY_TYPES = ("AUTH_FAILURE", "ACCESS_VIOLATION")

# Expected customer lifetime in months per churn risk label.
LIFETIME_MONTHS = {"HIGH": 12, "MEDIUM": 24, "LOW": 36}


def network_status(operational_status: Column) -> Column:
    """ACTIVE -> AVAILABLE, MAINTENANCE -> LIMITED, anything else -> UNAVAILABLE."""
    return (
        F.when(operational_status == "ACTIVE", "AVAILABLE")
        .when(operational_status == "MAINTENANCE", "LIMITED")
        .otherwise("UNAVAILABLE")
    )


def data_quality_score(hostname: Column, ip_address: Column) -> Column:
    """100 with both identifiers, 80 with one, 50 with neither; '' counts as present."""
    return (
        F.when(hostname.isNotNull() & ip_address.isNotNull(), F.lit(100))
        .when(hostname.isNotNull() | ip_address.isNotNull(), F.lit(80))
        .otherwise(F.lit(50))
        .cast("int")
    )


def event_category(alarm_type: Column) -> Column:
    return (
        F.when(alarm_type.isin(*CONNECTIVITY_TYPES), "CONNECTIVITY")
        .when(alarm_type.isin(*PERFORMANCE_TYPES), "PERFORMANCE")
        .when(alarm_type.isin(*SECURITY_TYPES), "SECURITY")
        .otherwise("OTHER")
    )


def customer_health(
    critical_tickets: Column, ticket_count: Column, critical_limit: int = 5, ticket_limit: int = 10
) -> Column:
    return (
        F.when(critical_tickets > critical_limit, "AT_RISK")
        .when(ticket_count > ticket_limit, "NEEDS_ATTENTION")
        .otherwise("GOOD")
    )


def network_health_score(critical_alarms: Column, alarm_count: Column) -> Column:
    return (
        F.when(critical_alarms > 5, F.lit(0))
        .when(alarm_count > 20, F.lit(25))
        .when(alarm_count > 10, F.lit(50))
        .when(alarm_count > 5, F.lit(75))
        .otherwise(F.lit(100))
        .cast("int")
    )


def churn_risk_score(
    critical_tickets: Column, days_since_last_ticket: Column, active_services: Column
) -> Column:
    return (
        F.when((critical_tickets > 3) & (days_since_last_ticket < 30), "HIGH")
        .when(active_services < 2, "MEDIUM")
        .otherwise("LOW")
    )


def upsell_opportunity(health: Column, active_services: Column) -> Column:
    return (
        F.when((health == "GOOD") & (active_services < 3), "HIGH")
        .when(health == "GOOD", "MEDIUM")
        .otherwise("LOW")
    )


def customer_lifetime_value(
    total_monthly_revenue: Column, churn_risk: Column, months: dict[str, int] | None = None
) -> Column:
    m = months or LIFETIME_MONTHS
    horizon = (
        F.when(churn_risk == "HIGH", F.lit(m["HIGH"]))
        .when(churn_risk == "MEDIUM", F.lit(m["MEDIUM"]))
        .otherwise(F.lit(m["LOW"]))
    )
    return (total_monthly_revenue * horizon).cast("decimal(38,2)")
