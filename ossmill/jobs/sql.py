"""DuckDB SQL that states what each job returns, over the source tables
registered as views under their own names (session time zone UTC).

These are the jobs' tests: written the direct way (literal joins, self
joins, windows) rather than the way the jobs compute, so a match checks the
optimised plans. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

AS_OF_TS = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
AS_OF_DATE = "DATE '2026-07-01'"


def _zoned(expr: str) -> str:
    """Timestamp text with '+00:00' appended when it carries no zone, so it
    reads as UTC whatever the session time zone."""
    zone = r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)$"
    return f"CASE WHEN regexp_matches({expr}, '{zone}') THEN {expr} ELSE {expr} || '+00:00' END"


# Bronze alarms: message bodies parsed to the six alarm fields.
BRONZE_CTE = f"""
msg AS (
    SELECT TRY(decode(body)) AS txt, enqueued_time FROM alarm_messages
),
obj AS (
    SELECT CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j,
           enqueued_time
    FROM msg
),
bronze AS (
    SELECT json_extract_string(j, '$.alarm_id') AS alarm_id,
           json_extract_string(j, '$.severity') AS severity,
           json_extract_string(j, '$.alarm_type') AS alarm_type,
           json_extract_string(j, '$.equipment_id') AS equipment_id,
           TRY_CAST({_zoned("json_extract_string(j, '$.timestamp')")} AS TIMESTAMPTZ) AS "timestamp",
           json_extract_string(j, '$.details') AS details,
           enqueued_time AS ingestion_time,
           CAST(timezone('UTC', enqueued_time) AS DATE) AS ingestion_date
    FROM obj
)"""

CATEGORY = """CASE WHEN alarm_type IN ('LINK_DOWN', 'INTERFACE_DOWN') THEN 'CONNECTIVITY'
         WHEN alarm_type IN ('CPU_UTILIZATION', 'MEMORY_UTILIZATION') THEN 'PERFORMANCE'
         WHEN alarm_type IN ('AUTH_FAILURE', 'ACCESS_VIOLATION') THEN 'SECURITY'
         ELSE 'OTHER' END"""

ENRICHED_CTE = BRONZE_CTE + f""",
enriched AS (
    SELECT b.*, e.region_id, e.hostname, e.ip_address, e.operational_status,
           {CATEGORY} AS event_category,
           CASE WHEN json_valid(b.details)
                THEN TRY_CAST(json_extract_string(b.details, '$.value') AS DOUBLE) END AS alarm_value
    FROM bronze b LEFT JOIN network_elements e ON e.element_id = b.equipment_id
)"""

INVENTORY_CTE = f"""
ranked_elements AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY element_id
        ORDER BY updated_at DESC NULLS LAST, operational_status ASC NULLS LAST,
                 hostname ASC NULLS LAST, ip_address ASC NULLS LAST) AS rn
    FROM network_elements
    WHERE element_id IS NOT NULL AND region_id IS NOT NULL
),
lowest_circuit AS (
    SELECT source_element_id, MIN(circuit_id) AS circuit_id FROM circuits GROUP BY source_element_id
),
inventory AS (
    SELECT r.element_id, r.region_id, r.hostname, r.ip_address, r.operational_status, r.element_type,
           r.vendor, r.model, r.site_code, r.installed_date, r.updated_at, c.circuit_id,
           {AS_OF_TS} AS last_updated,
           CASE WHEN r.operational_status = 'ACTIVE' THEN 'AVAILABLE'
                WHEN r.operational_status = 'MAINTENANCE' THEN 'LIMITED'
                ELSE 'UNAVAILABLE' END AS network_status,
           CASE WHEN r.hostname IS NOT NULL AND r.ip_address IS NOT NULL THEN 100
                WHEN r.hostname IS NOT NULL OR r.ip_address IS NOT NULL THEN 80
                ELSE 50 END AS data_quality_score
    FROM ranked_elements r LEFT JOIN lowest_circuit c ON c.source_element_id = r.element_id
    WHERE r.rn = 1
)"""

METRICS_CTE = ENRICHED_CTE + "," + INVENTORY_CTE + """,
element_alarms AS (
    SELECT equipment_id,
           COUNT(alarm_id) AS alarm_count,
           COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alarms,
           AVG(alarm_value) FILTER (WHERE event_category = 'PERFORMANCE') AS avg_performance_value,
           MAX("timestamp") AS last_event_time,
           COUNT(DISTINCT event_category) AS event_category_count
    FROM enriched GROUP BY equipment_id
),
metrics AS (
    SELECT i.element_id, i.hostname, i.network_status, i.region_id,
           COALESCE(a.alarm_count, 0) AS alarm_count,
           COALESCE(a.critical_alarms, 0) AS critical_alarms,
           a.avg_performance_value, a.last_event_time,
           COALESCE(a.event_category_count, 0) AS event_category_count,
           CASE WHEN COALESCE(a.critical_alarms, 0) > 5 THEN 0
                WHEN COALESCE(a.alarm_count, 0) > 20 THEN 25
                WHEN COALESCE(a.alarm_count, 0) > 10 THEN 50
                WHEN COALESCE(a.alarm_count, 0) > 5 THEN 75
                ELSE 100 END AS network_health_score
    FROM inventory i LEFT JOIN element_alarms a ON a.equipment_id = i.element_id
)"""

NETWORK_INVENTORY_SQL = f"WITH {INVENTORY_CTE} SELECT * FROM inventory"

BRONZE_ALARMS_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"

NETWORK_EVENTS_ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

NETWORK_PERFORMANCE_METRICS_SQL = f"WITH {METRICS_CTE} SELECT * FROM metrics"

ELEMENT_HEALTH_SQL = (
    f"WITH {METRICS_CTE} SELECT element_id, alarm_count, critical_alarms, network_health_score FROM metrics"
)

NETWORK_PERFORMANCE_DASHBOARD_SQL = f"""WITH {METRICS_CTE}
SELECT region_id, network_status, COUNT(*) AS element_count, AVG(network_health_score) AS avg_health_score,
       SUM(critical_alarms) AS total_critical_alarms, SUM(alarm_count) AS total_alarms
FROM metrics GROUP BY region_id, network_status"""

OPERATIONAL_METRICS_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS alarm_date, region_id, COUNT(*) AS alarms,
       COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alarms,
       COUNT(DISTINCT equipment_id) AS affected_elements
FROM enriched GROUP BY 1, 2"""

TOP_NOISY_ELEMENTS_SQL = f"""WITH {METRICS_CTE},
ranked AS (
    SELECT region_id, element_id, alarm_count, critical_alarms,
           ROW_NUMBER() OVER (PARTITION BY region_id
                              ORDER BY alarm_count DESC, critical_alarms DESC, element_id ASC) AS noise_rank
    FROM metrics WHERE region_id IS NOT NULL
)
SELECT region_id, noise_rank, element_id, alarm_count, critical_alarms FROM ranked WHERE noise_rank <= 10"""

REGION_INVENTORY_SUMMARY_SQL = f"""WITH {INVENTORY_CTE}
SELECT region_id, network_status, data_quality_score, COUNT(*) AS elements, COUNT(circuit_id) AS with_circuit
FROM inventory GROUP BY 1, 2, 3"""

ALARM_CATEGORY_PIVOT_SQL = f"""WITH {ENRICHED_CTE}
SELECT equipment_id, CAST(timezone('UTC', "timestamp") AS DATE) AS alarm_date,
       COUNT(*) FILTER (WHERE event_category = 'CONNECTIVITY') AS connectivity,
       COUNT(*) FILTER (WHERE event_category = 'PERFORMANCE') AS performance,
       COUNT(*) FILTER (WHERE event_category = 'SECURITY') AS security,
       COUNT(*) FILTER (WHERE event_category = 'OTHER') AS other,
       COUNT(*) AS total
FROM enriched WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2"""

CIRCUIT_CAPACITY_BY_REGION_SQL = f"""WITH {INVENTORY_CTE}
SELECT i.region_id, c.circuit_type, COUNT(*) AS circuits, SUM(c.bandwidth_mbps) AS total_mbps,
       COUNT(*) FILTER (WHERE c.circuit_status = 'IN_SERVICE') AS in_service
FROM circuits c JOIN inventory i ON i.element_id = c.source_element_id GROUP BY 1, 2"""

ELEMENT_TICKET_HEALTH_SQL = f"""WITH {METRICS_CTE},
t AS (
    SELECT element_id, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_tickets,
           COUNT(*) FILTER (WHERE ticket_status IN ('OPEN', 'IN_PROGRESS')) AS open_tickets
    FROM trouble_tickets GROUP BY element_id
)
SELECT m.element_id, m.region_id, m.alarm_count, m.network_health_score,
       COALESCE(t.tickets, 0) AS tickets, COALESCE(t.critical_tickets, 0) AS critical_tickets,
       COALESCE(t.open_tickets, 0) AS open_tickets
FROM metrics m LEFT JOIN t ON t.element_id = m.element_id"""

TICKET_ALARM_CORRELATION_SQL = f"""WITH {BRONZE_CTE}
SELECT t.ticket_id, t.element_id, t.created_date,
       COUNT(b.equipment_id) AS prior_alarms,
       COUNT(b.equipment_id) FILTER (WHERE b.severity = 'CRITICAL') AS prior_critical,
       MIN(b."timestamp") AS first_alarm_time
FROM trouble_tickets t
LEFT JOIN bronze b
  ON b.equipment_id = t.element_id
 AND b."timestamp" >= timezone('UTC', CAST(t.created_date AS TIMESTAMP)) - INTERVAL 24 HOUR
 AND b."timestamp" < timezone('UTC', CAST(t.created_date AS TIMESTAMP))
WHERE t.element_id IS NOT NULL AND t.created_date IS NOT NULL
GROUP BY 1, 2, 3"""

HEALTH = """CASE WHEN critical_tickets > 5 THEN 'AT_RISK'
         WHEN ticket_count > 10 THEN 'NEEDS_ATTENTION' ELSE 'GOOD' END"""

C360_TRUE_CTE = f"""
s_agg AS (
    SELECT customer_id, COUNT(*) AS s, COUNT(*) FILTER (WHERE service_status = 'ACTIVE') AS a
    FROM services GROUP BY customer_id
),
t_agg AS (
    SELECT customer_id, COUNT(*) AS t, COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS c,
           MAX(created_date) AS last_ticket_date
    FROM trouble_tickets GROUP BY customer_id
),
c360_counts AS (
    SELECT cu.customer_id, cu.customer_name, cu.account_type,
           COALESCE(s.s, 0) AS service_count, COALESCE(s.a, 0) AS active_services,
           COALESCE(t.t, 0) AS ticket_count, COALESCE(t.c, 0) AS critical_tickets, t.last_ticket_date
    FROM customers cu LEFT JOIN s_agg s ON s.customer_id = cu.customer_id
    LEFT JOIN t_agg t ON t.customer_id = cu.customer_id
),
c360 AS (SELECT *, {HEALTH} AS customer_health FROM c360_counts)"""

# The literal customers x services x tickets left join, grouped.
C360_JOINED_CTE = f"""
fan AS (
    SELECT cu.customer_id, cu.customer_name, cu.account_type, s.service_id, s.service_status, s.service_price,
           t.ticket_id, t.severity, t.created_date
    FROM customers cu
    LEFT JOIN services s ON s.customer_id = cu.customer_id
    LEFT JOIN trouble_tickets t ON t.customer_id = cu.customer_id
),
c360_counts AS (
    SELECT customer_id, customer_name, account_type,
           COUNT(service_id) AS service_count,
           COUNT(*) FILTER (WHERE service_status = 'ACTIVE') AS active_services,
           COUNT(ticket_id) AS ticket_count,
           COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_tickets,
           MAX(created_date) AS last_ticket_date
    FROM fan GROUP BY customer_id, customer_name, account_type
),
c360 AS (SELECT *, {HEALTH} AS customer_health FROM c360_counts)"""

C360_COLUMNS_SQL = """customer_id, customer_name, account_type, service_count, active_services, ticket_count,
       critical_tickets, last_ticket_date, customer_health"""

CUSTOMER_360_SQL = f"WITH {C360_TRUE_CTE} SELECT {C360_COLUMNS_SQL} FROM c360"

CUSTOMER_360_JOINED_SQL = f"WITH {C360_JOINED_CTE} SELECT {C360_COLUMNS_SQL} FROM c360"


def _insights_cte(c360_cte: str, joined: bool) -> str:
    tickets_join = "LEFT JOIN trouble_tickets t ON t.customer_id = c.customer_id" if joined else ""
    # The fan-out mode sums per-customer totals over every joined row, as
    # the joined-count definition does; true counts keep the per-customer totals.
    total = "SUM" if joined else "MAX"
    return f"""{c360_cte},
rev AS (
    SELECT c.customer_id, s.service_price * c.active_services AS monthly_revenue,
           c.service_count AS sc, c.active_services AS ac
    FROM c360 c LEFT JOIN services s ON s.customer_id = c.customer_id {tickets_join}
),
ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY monthly_revenue DESC NULLS LAST) AS service_rank
    FROM rev
),
per_customer AS (
    SELECT customer_id, SUM(monthly_revenue) AS total_monthly_revenue, {total}(sc) AS total_services,
           {total}(ac) AS total_active_services, AVG(monthly_revenue) AS avg_monthly_revenue,
           MAX(service_rank) AS top_service_rank
    FROM ranked GROUP BY customer_id
),
scored AS (
    SELECT c.*, p.total_monthly_revenue, p.total_services, p.total_active_services, p.avg_monthly_revenue,
           p.top_service_rank, datediff('day', c.last_ticket_date, {AS_OF_DATE}) AS days_since_last_ticket
    FROM c360 c JOIN per_customer p ON p.customer_id = c.customer_id
),
labelled AS (
    SELECT *,
           CASE WHEN critical_tickets > 3 AND days_since_last_ticket < 30 THEN 'HIGH'
                WHEN active_services < 2 THEN 'MEDIUM' ELSE 'LOW' END AS churn_risk_score,
           CASE WHEN customer_health = 'GOOD' AND active_services < 3 THEN 'HIGH'
                WHEN customer_health = 'GOOD' THEN 'MEDIUM' ELSE 'LOW' END AS upsell_opportunity
    FROM scored
),
insights AS (
    SELECT customer_id, customer_name, account_type, customer_health, churn_risk_score, upsell_opportunity,
           CAST(total_monthly_revenue AS DECIMAL(38, 2)) AS total_monthly_revenue,
           total_services, total_active_services, CAST(avg_monthly_revenue AS DOUBLE) AS avg_monthly_revenue,
           top_service_rank,
           CAST(total_monthly_revenue * CASE churn_risk_score WHEN 'HIGH' THEN 12 WHEN 'MEDIUM' THEN 24 ELSE 36 END
                AS DECIMAL(38, 2)) AS customer_lifetime_value
    FROM labelled
)"""


INSIGHTS_CTE = _insights_cte(C360_TRUE_CTE, joined=False)
INSIGHTS_JOINED_CTE = _insights_cte(C360_JOINED_CTE, joined=True)

CUSTOMER_INSIGHTS_SQL = f"WITH {INSIGHTS_CTE} SELECT * FROM insights"

CUSTOMER_INSIGHTS_JOINED_SQL = f"WITH {INSIGHTS_JOINED_CTE} SELECT * FROM insights"

CUSTOMER_TICKET_TOP_SQL = f"""WITH {C360_TRUE_CTE},
ranked AS (
    SELECT account_type, customer_id, critical_tickets, ticket_count,
           ROW_NUMBER() OVER (PARTITION BY account_type
                              ORDER BY critical_tickets DESC, ticket_count DESC, customer_id ASC) AS ticket_rank
    FROM c360
)
SELECT account_type, ticket_rank, customer_id, critical_tickets, ticket_count FROM ranked WHERE ticket_rank <= 20"""

REVENUE_ROLLUP_SQL = f"""WITH {INSIGHTS_CTE}
SELECT CASE GROUPING(account_type, churn_risk_score) WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'ACCOUNT_TYPE' ELSE 'TOTAL' END
           AS level,
       account_type, churn_risk_score, COUNT(*) AS customers,
       CAST(SUM(total_monthly_revenue) AS DECIMAL(38, 2)) AS revenue,
       CAST(SUM(customer_lifetime_value) AS DECIMAL(38, 2)) AS clv
FROM insights GROUP BY ROLLUP (account_type, churn_risk_score)"""

CHURN_UPSELL_CUBE_SQL = f"""WITH {INSIGHTS_CTE}
SELECT customer_health, churn_risk_score, upsell_opportunity,
       CAST(GROUPING(customer_health, churn_risk_score, upsell_opportunity) AS INTEGER) AS grouping_mask,
       COUNT(*) AS customers
FROM insights GROUP BY CUBE (customer_health, churn_risk_score, upsell_opportunity)"""

ALARM_DEDUP_SQL = f"""WITH {BRONZE_CTE},
keyed AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY alarm_id ORDER BY ingestion_time) AS rn,
           COUNT(*) OVER (PARTITION BY alarm_id) AS deliveries
    FROM bronze WHERE alarm_id IS NOT NULL
)
SELECT alarm_id, severity, alarm_type, equipment_id, "timestamp", details, ingestion_time, ingestion_date, deliveries
FROM keyed WHERE rn = 1
UNION ALL
SELECT *, CAST(1 AS BIGINT) AS deliveries FROM bronze WHERE alarm_id IS NULL"""

OPEN_ALARMS_SQL = f"""WITH {BRONZE_CTE},
timed AS (SELECT * FROM bronze WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL),
open AS (
  SELECT * FROM timed a
  WHERE severity IS DISTINCT FROM 'CLEARED' AND NOT EXISTS (
    SELECT 1 FROM timed c WHERE c.severity = 'CLEARED' AND c.equipment_id = a.equipment_id
      AND c.alarm_type IS NOT DISTINCT FROM a.alarm_type AND c."timestamp" >= a."timestamp"))
SELECT equipment_id, alarm_type,
  (ARRAY['CRITICAL', 'MAJOR', 'MINOR', 'WARNING'])[min(list_position(['CRITICAL', 'MAJOR', 'MINOR', 'WARNING'], severity))] AS severity,
  min("timestamp") AS raised_at, max("timestamp") AS last_alarm_at, count(DISTINCT alarm_id) AS alarms
FROM open GROUP BY equipment_id, alarm_type"""

ALARM_DEDUP_STREAM_SQL = f"""WITH {BRONZE_CTE},
keyed AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY alarm_id ORDER BY ingestion_time) AS rn
    FROM bronze WHERE alarm_id IS NOT NULL
)
SELECT alarm_id, severity, alarm_type, equipment_id, "timestamp", details, ingestion_time, ingestion_date
FROM keyed WHERE rn = 1
UNION ALL
SELECT * FROM bronze WHERE alarm_id IS NULL"""

ALARM_WINDOW_COUNTS_SQL = f"""WITH {BRONZE_CTE},
w AS (
    SELECT equipment_id, severity, to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start
    FROM bronze WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT equipment_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, COUNT(*) AS alarms,
       COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alarms
FROM w GROUP BY 1, 2"""

LATE_ALARMS_SQL = f"""WITH {BRONZE_CTE},
d AS (
    SELECT alarm_id, equipment_id, "timestamp", ingestion_time,
           (epoch_us(ingestion_time) - epoch_us("timestamp")) / 1e6 AS delay_seconds,
           CAST(timezone('UTC', "timestamp") AS DATE) <> CAST(timezone('UTC', ingestion_time) AS DATE) AS crosses_date
    FROM bronze WHERE "timestamp" IS NOT NULL
)
SELECT * FROM d WHERE delay_seconds > 3600"""

INGEST_LAG_STATS_SQL = f"""WITH {BRONZE_CTE},
lags AS (
    SELECT ingestion_date, (epoch_us(ingestion_time) - epoch_us("timestamp")) / 1e6 AS lag
    FROM bronze WHERE "timestamp" IS NOT NULL
),
ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ingestion_date ORDER BY lag) AS r,
           COUNT(*) OVER (PARTITION BY ingestion_date) AS n
    FROM lags
)
SELECT ingestion_date, COUNT(*) AS alarms, AVG(lag) AS mean_lag,
       MIN(lag) FILTER (WHERE r = (n + 1) // 2) AS median_lag, MAX(lag) AS max_lag,
       COUNT(*) FILTER (WHERE lag > 3600) AS late
FROM ordered GROUP BY ingestion_date"""

ALARM_SEQUENCE_GAPS_SQL = """WITH s AS (SELECT DISTINCT bus_partition, sequence_number FROM alarm_messages),
p AS (
    SELECT bus_partition, sequence_number,
           LAG(sequence_number) OVER (PARTITION BY bus_partition ORDER BY sequence_number) AS prev
    FROM s
)
SELECT bus_partition, prev + 1 AS gap_start, sequence_number - 1 AS gap_end, sequence_number - prev - 1 AS missing
FROM p WHERE sequence_number - prev > 1"""

ALARM_TIME_WINDOW_SQL = f"""WITH {BRONZE_CTE},
a AS (SELECT * FROM bronze WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL),
numbered AS (
    SELECT *, ROW_NUMBER() OVER () AS row_key,
           LAG("timestamp") OVER (PARTITION BY equipment_id
                                  ORDER BY "timestamp", alarm_id ASC NULLS FIRST, ingestion_time) AS prev_ts
    FROM a
),
windowed AS (
    SELECT x.row_key, COUNT(*) AS alarms_in_window
    FROM numbered x JOIN a y
      ON y.equipment_id = x.equipment_id
     AND y."timestamp" BETWEEN x."timestamp" - INTERVAL 24 HOUR AND x."timestamp"
    GROUP BY x.row_key
)
SELECT n.alarm_id, n.equipment_id, n."timestamp", n.ingestion_time, w.alarms_in_window,
       (epoch_us(n."timestamp") - epoch_us(n.prev_ts)) / 1e6 AS seconds_since_previous
FROM numbered n JOIN windowed w ON w.row_key = n.row_key"""

ALARM_BURSTS_SQL = f"""WITH {BRONZE_CTE},
a AS (
    SELECT equipment_id, severity, "timestamp",
           LAG("timestamp") OVER (PARTITION BY equipment_id ORDER BY "timestamp") AS prev_ts
    FROM bronze WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
),
flagged AS (
    SELECT *, SUM(CASE WHEN prev_ts IS NULL OR "timestamp" - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY equipment_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS burst
    FROM a
)
SELECT equipment_id, MIN("timestamp") AS burst_start, MAX("timestamp") AS burst_end, COUNT(*) AS alarms,
       COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alarms
FROM flagged GROUP BY equipment_id, burst"""

PROVISIONING_CTE = f"""
lines AS (
    SELECT file_name, line_no, arrived_at, json_text,
           CASE WHEN json_valid(json_text) AND json_type(json_text) = 'OBJECT' THEN json_text END AS j
    FROM provisioning_events
),
parsed AS (
    SELECT file_name, line_no,
           json_extract_string(j, '$.event_id') AS event_id,
           TRY_CAST(json_extract_string(j, '$.service_id') AS BIGINT) AS service_id,
           TRY_CAST(json_extract_string(j, '$.customer_id') AS BIGINT) AS customer_id,
           json_extract_string(j, '$.service_status') AS service_status,
           TRY_CAST(json_extract_string(j, '$.service_price') AS DECIMAL(12, 2)) AS service_price,
           json_extract_string(j, '$.plan_name') AS plan_name,
           TRY_CAST({_zoned("json_extract_string(j, '$.event_time')")} AS TIMESTAMPTZ) AS event_time,
           json_extract_string(j, '$.channel') AS channel,
           CASE WHEN j IS NULL THEN json_text END AS corrupt_record
    FROM lines
)"""

PROVISIONING_INGEST_SQL = f"WITH {PROVISIONING_CTE} SELECT * FROM parsed"

PROVISIONING_SCHEMA_DRIFT_SQL = """WITH k AS (
    SELECT DISTINCT file_name, line_no, arrived_at, unnest(json_keys(json_text)) AS field
    FROM provisioning_events WHERE json_valid(json_text) AND json_type(json_text) = 'OBJECT'
)
SELECT field, COUNT(DISTINCT file_name) AS files, COUNT(*) AS lines, MIN(arrived_at) AS first_arrival,
       MAX(arrived_at) AS last_arrival
FROM k GROUP BY field"""

SERVICES_UPSERT_SQL = f"""WITH {PROVISIONING_CTE},
ev AS (SELECT * FROM parsed WHERE corrupt_record IS NULL AND service_id IS NOT NULL),
latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY service_id
                                 ORDER BY event_time DESC NULLS LAST, file_name DESC, line_no DESC) AS rn,
           MIN(event_time) OVER (PARTITION BY service_id) AS first_time
    FROM ev
),
l AS (SELECT * FROM latest WHERE rn = 1),
j AS (
    SELECT COALESCE(s.service_id, l.service_id) AS service_id, s.service_id IS NOT NULL AS has_row,
           l.service_id IS NOT NULL AS has_event,
           (l.service_id IS NOT NULL AND (s.updated_at IS NULL OR l.event_time > s.updated_at)) AS newer,
           s.customer_id AS s_customer_id, s.service_status AS s_status, s.service_price AS s_price,
           s.plan_name AS s_plan, s.activated_at AS s_activated, s.updated_at AS s_updated,
           l.customer_id AS e_customer_id, l.service_status AS e_status, l.service_price AS e_price,
           l.plan_name AS e_plan, l.event_time AS e_time, l.first_time
    FROM services s FULL OUTER JOIN l ON l.service_id = s.service_id
)
SELECT service_id,
       CASE WHEN NOT has_row OR COALESCE(newer, FALSE) THEN e_customer_id ELSE s_customer_id END AS customer_id,
       CASE WHEN NOT has_row OR COALESCE(newer, FALSE) THEN e_status ELSE s_status END AS service_status,
       CASE WHEN NOT has_row OR COALESCE(newer, FALSE) THEN e_price ELSE s_price END AS service_price,
       CASE WHEN NOT has_row OR COALESCE(newer, FALSE) THEN e_plan ELSE s_plan END AS plan_name,
       CASE WHEN has_row THEN s_activated ELSE first_time END AS activated_at,
       CASE WHEN NOT has_row OR COALESCE(newer, FALSE) THEN e_time ELSE s_updated END AS updated_at
FROM j"""

SERVICE_STATUS_HISTORY_SQL = f"""WITH {PROVISIONING_CTE},
ev AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY event_id, service_id, customer_id, service_status, service_price, plan_name, event_time
        ORDER BY file_name, line_no) AS copy
    FROM parsed
    WHERE corrupt_record IS NULL AND service_id IS NOT NULL AND event_time IS NOT NULL
),
versions AS (
    SELECT service_id, service_status, activated_at AS start, 0 AS src, NULL::TIMESTAMPTZ AS t,
           NULL::VARCHAR AS f, NULL::INTEGER AS l
    FROM services
    UNION ALL
    SELECT service_id, service_status, event_time, 1, event_time, file_name, line_no FROM ev WHERE copy = 1
),
ordered AS (
    SELECT *, ROW_NUMBER() OVER w AS pos, LAG(service_status) OVER w AS prev_status
    FROM versions WINDOW w AS (PARTITION BY service_id ORDER BY src, t, f, l)
),
changes AS (
    SELECT * FROM ordered WHERE pos = 1 OR prev_status IS DISTINCT FROM service_status
)
SELECT service_id, service_status, start AS valid_from,
       LEAD(start) OVER w AS valid_to, LEAD(pos) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY service_id ORDER BY pos)"""

ELEMENT_COLUMNS_SQL = """element_id, region_id, hostname, ip_address, operational_status, element_type, vendor,
       model, site_code, installed_date, updated_at"""

SNAPSHOT_DIFF_SQL = f"""WITH o AS (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM elements_prior WHERE element_id IS NOT NULL),
n AS (SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM network_elements WHERE element_id IS NOT NULL),
diff AS (
    (SELECT * FROM o EXCEPT SELECT * FROM n)
    UNION ALL
    (SELECT * FROM n EXCEPT SELECT * FROM o)
),
k AS (SELECT DISTINCT element_id FROM diff)
SELECT k.element_id,
       CASE WHEN k.element_id NOT IN (SELECT element_id FROM o) THEN 'INSERT'
            WHEN k.element_id NOT IN (SELECT element_id FROM n) THEN 'DELETE'
            ELSE 'UPDATE' END AS change
FROM k"""

LIVE_COPY_SYNC_SQL = f"SELECT DISTINCT {ELEMENT_COLUMNS_SQL} FROM network_elements WHERE element_id IS NOT NULL"

JDBC_RANGE_SCAN_SQL = "SELECT * FROM network_elements"

JDBC_MODULO_SCAN_SQL = "SELECT * FROM circuits"

TRANSFER_ESTIMATE_SQL = """WITH s AS (
    SELECT source, COUNT(*) AS files, CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS bytes FROM file_manifest GROUP BY source
)
SELECT source, g.gbps, files, bytes, bytes * 8 / 1e9 AS gigabits, bytes * 8 / 1e9 / g.gbps AS seconds,
       bytes * 8 / 1e9 / g.gbps / 86400 AS days
FROM s CROSS JOIN (VALUES (1), (10), (100)) AS g(gbps)"""


def _reference_check(name: str, table: str, col: str, keys_sql: str) -> str:
    return f"""SELECT '{name}' AS "check", COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE r.{col} IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE r.{col} IS NOT NULL AND r.{col} NOT IN (SELECT k FROM ({keys_sql}) WHERE k IS NOT NULL))
           AS orphan_refs
FROM {table} r"""


ORPHAN_REFERENCES_SQL = f"""WITH {BRONZE_CTE}
{_reference_check('services.customer_id', 'services', 'customer_id', 'SELECT customer_id AS k FROM customers')}
UNION ALL
{_reference_check('trouble_tickets.customer_id', 'trouble_tickets', 'customer_id', 'SELECT customer_id AS k FROM customers')}
UNION ALL
{_reference_check('circuits.source_element_id', 'circuits', 'source_element_id', 'SELECT element_id AS k FROM network_elements')}
UNION ALL
{_reference_check('trouble_tickets.element_id', 'trouble_tickets', 'element_id', 'SELECT element_id AS k FROM network_elements')}
UNION ALL
{_reference_check('alarms.equipment_id', 'bronze', 'equipment_id', 'SELECT element_id AS k FROM network_elements')}"""

# Columns of the profiled tables, in order; True marks text columns.
PROFILED_COLUMNS = {
    "network_elements": [
        ("element_id", True), ("region_id", False), ("hostname", True), ("ip_address", True),
        ("operational_status", True), ("element_type", True), ("vendor", True), ("model", True),
        ("site_code", True), ("installed_date", False), ("updated_at", False),
    ],
    "circuits": [
        ("circuit_id", False), ("source_element_id", True), ("target_element_id", True), ("circuit_type", True),
        ("bandwidth_mbps", False), ("circuit_status", True), ("provisioned_date", False),
    ],
    "customers": [
        ("customer_id", False), ("customer_name", True), ("account_type", True), ("contact_email", True),
        ("contact_phone", True), ("created_at", False),
    ],
    "services": [
        ("service_id", False), ("customer_id", False), ("service_status", True), ("service_price", False),
        ("plan_name", True), ("activated_at", False), ("updated_at", False),
    ],
    "trouble_tickets": [
        ("ticket_id", False), ("customer_id", False), ("element_id", True), ("severity", True),
        ("created_date", False), ("ticket_status", True), ("description", True),
    ],
    "crm_accounts": [
        ("account_id", True), ("oss_customer_id__c", False), ("name", True), ("account_type__c", True),
        ("customer_health__c", True), ("churn_risk__c", True), ("upsell_opportunity__c", True),
        ("monthly_revenue__c", False), ("active_services__c", False), ("customer_lifetime_value__c", False),
        ("last_sync_date__c", False),
    ],
}


def _profile_table(table: str, columns: list) -> str:
    first = columns[0][0]
    parts = []
    for col, is_text in columns:
        blanks = f"COUNT(*) FILTER (WHERE regexp_matches({col}, '^[\\s\\x0b]*$'))" if is_text else "0"
        parts.append(
            f"""SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT({col}) AS nulls, {blanks} AS blanks, COUNT(DISTINCT {col}) AS distinct_values,
       (SELECT COUNT(*) - COUNT(DISTINCT {first}) FROM {table}) AS repeated_first_column,
       (SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows
FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


TABLE_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_table(t, c) for t, c in PROFILED_COLUMNS.items())

HEAVY_HITTER_EQUIPMENT_SQL = f"""WITH {BRONZE_CTE},
c AS (SELECT equipment_id, COUNT(*) AS approx_alarms FROM bronze WHERE equipment_id IS NOT NULL GROUP BY 1),
n AS (SELECT COUNT(*) AS total FROM bronze WHERE equipment_id IS NOT NULL)
SELECT equipment_id, approx_alarms, approx_alarms / total AS share FROM c, n WHERE approx_alarms >= 0.01 * total"""

COMPACT_TABLE_SQL = f"WITH {BRONZE_CTE} SELECT ingestion_date, COUNT(*) AS row_count FROM bronze GROUP BY 1"

BRONZE_SNAPSHOT_SQL = f"""SELECT 'network_elements' AS table_name, COUNT(*) AS row_count, {AS_OF_DATE} AS ingestion_date FROM network_elements
UNION ALL SELECT 'circuits', COUNT(*), {AS_OF_DATE} FROM circuits
UNION ALL SELECT 'services', COUNT(*), {AS_OF_DATE} FROM services
UNION ALL SELECT 'customers', COUNT(*), {AS_OF_DATE} FROM customers
UNION ALL SELECT 'trouble_tickets', COUNT(*), {AS_OF_DATE} FROM trouble_tickets"""

BI_EXTRACTS_SQL = f"""WITH {METRICS_CTE}, {INSIGHTS_CTE}
SELECT 'network_performance' AS extract, COUNT(*) AS row_count FROM metrics
UNION ALL SELECT 'customer_insights', COUNT(*) FROM insights
UNION ALL SELECT 'operational_metrics', COUNT(*) FROM (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE), region_id FROM enriched)"""

CRM_EXPORT_CTE = INSIGHTS_CTE + f""",
export AS (
    SELECT customer_id AS oss_customer_id__c, customer_name AS name, account_type AS account_type__c,
           customer_health AS customer_health__c, churn_risk_score AS churn_risk__c,
           upsell_opportunity AS upsell_opportunity__c, total_monthly_revenue AS monthly_revenue__c,
           total_active_services AS active_services__c, customer_lifetime_value AS customer_lifetime_value__c,
           {AS_OF_TS} AS last_sync_date__c
    FROM insights
)"""

CRM_EXPORT_SQL = f"""WITH {CRM_EXPORT_CTE}
SELECT COALESCE(t.account_id, 'OSS-' || CAST(e.oss_customer_id__c AS VARCHAR)) AS account_id,
       COALESCE(e.oss_customer_id__c, t.oss_customer_id__c) AS oss_customer_id__c,
       CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.name ELSE t.name END AS name,
       CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.account_type__c ELSE t.account_type__c END AS account_type__c,
       CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.customer_health__c ELSE t.customer_health__c END AS customer_health__c,
       CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.churn_risk__c ELSE t.churn_risk__c END AS churn_risk__c,
       CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.upsell_opportunity__c ELSE t.upsell_opportunity__c END AS upsell_opportunity__c,
       CAST(CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.monthly_revenue__c ELSE t.monthly_revenue__c END AS DECIMAL(38, 2)) AS monthly_revenue__c,
       CAST(CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.active_services__c ELSE t.active_services__c END AS BIGINT) AS active_services__c,
       CAST(CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.customer_lifetime_value__c ELSE t.customer_lifetime_value__c END AS DECIMAL(38, 2)) AS customer_lifetime_value__c,
       CASE WHEN e.oss_customer_id__c IS NOT NULL THEN e.last_sync_date__c ELSE t.last_sync_date__c END AS last_sync_date__c
FROM crm_accounts t FULL OUTER JOIN export e ON e.oss_customer_id__c = t.oss_customer_id__c"""

CRM_SYNC_STATUS_SQL = f"""WITH {INSIGHTS_CTE}
SELECT customer_id, 'SYNCED' AS sync_status, {AS_OF_TS} AS sync_date FROM insights"""

CRM_VALUE_COLUMNS = (
    "name", "account_type__c", "customer_health__c", "churn_risk__c", "upsell_opportunity__c",
    "monthly_revenue__c", "active_services__c", "customer_lifetime_value__c",
)

CRM_SYNC_DIFF_SQL = f"""WITH {CRM_EXPORT_CTE},
pairs AS (
    SELECT COALESCE(t.oss_customer_id__c, e.oss_customer_id__c) AS id,
           t.oss_customer_id__c IS NOT NULL AS in_crm, e.oss_customer_id__c IS NOT NULL AS in_export,
           list_filter([{', '.join(f"CASE WHEN t.{c} IS DISTINCT FROM e.{c} THEN '{c}' END" for c in CRM_VALUE_COLUMNS)}],
                       lambda x: x IS NOT NULL) AS fields
    FROM (SELECT * FROM crm_accounts WHERE oss_customer_id__c IS NOT NULL) t
    FULL OUTER JOIN export e ON e.oss_customer_id__c = t.oss_customer_id__c
),
g AS (
    SELECT id, bool_or(in_crm) AS in_crm, bool_or(in_export) AS in_export,
           list_sort(list_distinct(flatten(list(fields)))) AS fields
    FROM pairs GROUP BY id
)
SELECT id AS oss_customer_id__c,
       CASE WHEN NOT in_crm THEN 'INSERT' WHEN NOT in_export THEN 'ORPHAN'
            WHEN len(fields) > 0 THEN 'UPDATE' ELSE 'UNCHANGED' END AS change_type,
       CASE WHEN in_crm AND in_export AND len(fields) > 0 THEN fields ELSE []::VARCHAR[] END AS changed_fields
FROM g"""

DUPLICATE_FILES_SQL = """SELECT lower(sha256(content)) AS sha256, COUNT(*) AS files, SUM(length) AS total_bytes,
       list_sort(list(path)) AS paths
FROM device_files GROUP BY 1 HAVING COUNT(*) >= 2"""

SERVICE_REVENUE_RANK_SQL = f"""WITH {C360_TRUE_CTE}
SELECT s.service_id, s.customer_id, s.service_price,
       CAST(s.service_price * c.active_services AS DECIMAL(38, 2)) AS monthly_revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY s.customer_id
                               ORDER BY s.service_price * c.active_services DESC NULLS LAST) AS INTEGER) AS service_rank
FROM services s JOIN c360 c ON c.customer_id = s.customer_id"""

ALARM_CLEAR_TIMES_SQL = f"""WITH deliveries AS ({ALARM_DEDUP_STREAM_SQL}),
a AS (SELECT * FROM deliveries WHERE equipment_id IS NOT NULL AND alarm_type IS NOT NULL AND "timestamp" IS NOT NULL),
raised AS (SELECT * FROM a WHERE severity IS DISTINCT FROM 'CLEARED'),
cleared AS (SELECT equipment_id, alarm_type, "timestamp" AS cleared_at FROM a WHERE severity = 'CLEARED')
SELECT r.alarm_id, r.equipment_id, r.alarm_type, r.severity, r."timestamp" AS raised_at, c.cleared_at,
       (epoch_us(c.cleared_at) - epoch_us(r."timestamp")) / 1e6 AS clear_seconds
FROM raised r ASOF LEFT JOIN cleared c
  ON c.equipment_id = r.equipment_id AND c.alarm_type = r.alarm_type AND c.cleared_at >= r."timestamp"
"""

ELEMENT_MTTR_SQL = f"""WITH clears AS ({ALARM_CLEAR_TIMES_SQL})
SELECT equipment_id, CAST(date_trunc('month', CAST(timezone('UTC', raised_at) AS DATE)) AS DATE) AS month,
       COUNT(*) AS raised, COUNT(cleared_at) AS cleared, AVG(clear_seconds) AS mean_clear_seconds,
       MAX(clear_seconds) AS max_clear_seconds
FROM clears GROUP BY 1, 2"""

MONTH_START, MONTH_END = "TIMESTAMPTZ '2026-06-01 00:00:00+00'", "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

ELEMENT_AVAILABILITY_SQL = f"""WITH {BRONZE_CTE},{INVENTORY_CTE},
links AS (SELECT * FROM bronze WHERE alarm_type IN ('LINK_DOWN', 'INTERFACE_DOWN') AND "timestamp" IS NOT NULL),
clears AS (SELECT equipment_id, alarm_type, "timestamp" AS cleared_at FROM links WHERE severity = 'CLEARED'),
outages AS (
    SELECT r.equipment_id, greatest(r."timestamp", {MONTH_START}) AS s, least(COALESCE(c.cleared_at, {MONTH_END}), {MONTH_END}) AS e
    FROM links r ASOF LEFT JOIN clears c
      ON c.equipment_id = r.equipment_id AND c.alarm_type = r.alarm_type AND c.cleared_at >= r."timestamp"
    WHERE r.severity IS DISTINCT FROM 'CLEARED'
),
ordered AS (
    SELECT *, MAX(e) OVER (PARTITION BY equipment_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM outages WHERE s < e
),
down AS (
    SELECT equipment_id, SUM(greatest(0, epoch_us(e) - greatest(epoch_us(s), COALESCE(epoch_us(reach), epoch_us(s))))) / 1e6 AS seconds
    FROM ordered GROUP BY 1
)
SELECT i.element_id, COALESCE(d.seconds, 0) AS down_seconds,
       100 * (1 - COALESCE(d.seconds, 0) / ((epoch_us({MONTH_END}) - epoch_us({MONTH_START})) / 1e6)) AS availability_pct
FROM inventory i LEFT JOIN down d ON d.equipment_id = i.element_id"""

ALARM_PROBABLE_CAUSE_SQL = f"""WITH {BRONZE_CTE},
raised AS (
    SELECT *, ROW_NUMBER() OVER () AS n FROM bronze
    WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL AND severity IS DISTINCT FROM 'CLEARED'
),
links AS (
    SELECT source_element_id AS a, target_element_id AS b FROM circuits WHERE source_element_id <> target_element_id
    UNION SELECT target_element_id, source_element_id FROM circuits WHERE source_element_id <> target_element_id
),
candidates AS (
    SELECT r.n, c.equipment_id, c."timestamp", ROW_NUMBER() OVER (PARTITION BY r.n ORDER BY c."timestamp", c.equipment_id) AS place
    FROM raised r JOIN links l ON l.a = r.equipment_id JOIN raised c ON c.equipment_id = l.b
     AND c."timestamp" < r."timestamp" AND c."timestamp" >= r."timestamp" - INTERVAL 5 MINUTE
)
SELECT r.alarm_id, r.equipment_id, r."timestamp", r.ingestion_time, c.equipment_id AS cause_equipment_id, c."timestamp" AS cause_time
FROM raised r LEFT JOIN candidates c ON c.n = r.n AND c.place = 1"""


OPERATIONAL_METRICS_RESTATED_SQL = f"""WITH {ENRICHED_CTE},
e AS (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS alarm_date FROM enriched),
days AS (SELECT ingestion_date, alarm_date, region_id, COUNT(*) AS alarms_added FROM e GROUP BY 1, 2, 3)
SELECT d.ingestion_date, d.alarm_date, d.region_id, d.alarms_added, COUNT(*) AS alarms,
       COUNT(*) FILTER (WHERE e.severity = 'CRITICAL') AS critical_alarms, COUNT(DISTINCT e.equipment_id) AS affected_elements
FROM days d JOIN e ON e.alarm_date IS NOT DISTINCT FROM d.alarm_date AND e.region_id IS NOT DISTINCT FROM d.region_id
                  AND e.ingestion_date <= d.ingestion_date
GROUP BY 1, 2, 3, 4"""

# The services' whole state at the end of every day, compared with the day before.
REVENUE_MOVEMENTS_SQL = f"""WITH {PROVISIONING_CTE},
ev AS (
    SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM parsed
    WHERE corrupt_record IS NULL AND service_id IS NOT NULL AND event_time IS NOT NULL
),
days AS (SELECT DISTINCT day FROM ev),
latest AS (
    SELECT d.day, e.service_id, e.event_time, CASE WHEN e.service_status = 'ACTIVE' THEN COALESCE(e.service_price, 0) ELSE 0 END AS fee
    FROM days d JOIN ev e ON e.day <= d.day
    QUALIFY ROW_NUMBER() OVER (PARTITION BY d.day, e.service_id ORDER BY e.event_time DESC, e.file_name DESC, e.line_no DESC) = 1
),
own AS (
    SELECT d.day, s.service_id, s.updated_at, CASE WHEN s.service_status = 'ACTIVE' THEN COALESCE(s.service_price, 0) ELSE 0 END AS fee
    FROM days d CROSS JOIN services s
),
state AS (
    SELECT COALESCE(o.day, l.day) AS day, COALESCE(o.service_id, l.service_id) AS service_id, COALESCE(o.fee, 0) AS own_fee,
           CASE WHEN l.service_id IS NOT NULL AND (o.service_id IS NULL OR o.updated_at IS NULL OR l.event_time > o.updated_at)
                THEN l.fee ELSE o.fee END AS fee
    FROM own o FULL JOIN latest l ON l.day = o.day AND l.service_id = o.service_id
),
moves AS (SELECT *, LAG(fee, 1, own_fee) OVER (PARTITION BY service_id ORDER BY day) AS old FROM state)
SELECT day AS revenue_date, SUM(old) AS opening,
       COALESCE(SUM(fee - old) FILTER (WHERE old = 0), 0) AS new_revenue,
       COALESCE(SUM(fee - old) FILTER (WHERE old <> 0 AND fee = 0), 0) AS lost_revenue,
       COALESCE(SUM(fee - old) FILTER (WHERE old <> 0 AND fee <> 0 AND fee > old), 0) AS raised,
       COALESCE(SUM(fee - old) FILTER (WHERE old <> 0 AND fee <> 0 AND fee < old), 0) AS lowered,
       SUM(fee) AS closing
FROM moves GROUP BY 1"""

MIGRATION_SCHEDULE_SQL = """WITH files AS (
    SELECT file_id, source, modified_at, greatest(COALESCE(bytes, 0), 0)::HUGEINT AS size FROM file_manifest
),
queue AS (
    SELECT *, ROW_NUMBER() OVER w AS queue_no, SUM(size) OVER w - size AS bytes_before
    FROM files WINDOW w AS (ORDER BY source NULLS LAST, modified_at, file_id, size ROWS UNBOUNDED PRECEDING)
)
SELECT file_id, source, queue_no, bytes_before::DECIMAL(38, 0) AS bytes_before, bytes_before::DOUBLE * 8 / 1e9 AS start_seconds,
       (bytes_before // 10800000000000)::BIGINT AS transfer_day
FROM queue"""

CUSTOMER_ERASURE_SQL = f"""WITH state AS ({SERVICES_UPSERT_SQL}),
lines AS ({PROVISIONING_INGEST_SQL}),
ids AS (
    SELECT customer_id FROM state GROUP BY 1
    HAVING bool_and(service_status IS NOT DISTINCT FROM 'TERMINATED') AND customer_id IN (SELECT customer_id FROM customers)
),
found AS (
    SELECT 'customers' AS table_name, customer_id IN (FROM ids) AS erased FROM customers
    UNION ALL SELECT 'services', customer_id IN (FROM ids) FROM services
    UNION ALL SELECT 'trouble_tickets', customer_id IN (FROM ids) FROM trouble_tickets
    UNION ALL SELECT 'crm_accounts', oss_customer_id__c IN (FROM ids) FROM crm_accounts
    UNION ALL SELECT 'provisioning_events', CASE WHEN corrupt_record IS NULL THEN customer_id IN (FROM ids)
        ELSE list_has_any(regexp_extract_all(corrupt_record, '[0-9]+'), (SELECT list(customer_id::VARCHAR) FROM ids)) END FROM lines
)
SELECT table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE erased) AS rows_erased,
       COUNT(*) - COUNT(*) FILTER (WHERE erased) AS rows_after
FROM found GROUP BY 1"""
