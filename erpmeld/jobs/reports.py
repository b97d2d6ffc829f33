"""Reporting jobs on delivery performance, prices and master-data consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpmeld.columns import EXTRACT_SCHEMAS, MATERIAL_TABLES, ORDER_TABLES
from erpmeld.jobs.materials import (
    ACTIVE_MATERIALS_SQL,
    LOCAL_MATERIAL_SQL,
    MATERIAL_PLANTS_SQL,
    VALUATION_AREAS_SQL,
)
from erpmeld.jobs.orders import ORDER_ITEMS_SQL, ORDER_MATERIALS_SQL, PROCESS_ORDER_SQL
from erpmeld.jobs.sqltext import AS_OF_SQL, nulls_last, text_date
from erpmeld.plans import materials as material_plan
from erpmeld.plans import orders as order_plan
from erpmeld.plans import reports as plan
from erpmeld.sources.extracts import extract_path, load_extracts, read_extract


def _process_order(spark: SparkSession, root: str) -> DataFrame:
    return order_plan.build_process_order(load_extracts(spark, root, ORDER_TABLES))


def _local_material(spark: SparkSession, root: str) -> DataFrame:
    return material_plan.build_local_material(load_extracts(spark, root, MATERIAL_TABLES))


def delivery_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per delivery bucket and system."""
    return plan.delivery_bucket_summary(_process_order(spark, root))


def on_time_rate_by_plant_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time delivery rate per plant."""
    return plan.on_time_rate_by_plant_month(_process_order(spark, root))


def late_materials_top(spark: SparkSession, root: str) -> DataFrame:
    """Twenty materials per system with most items finished after plan."""
    tables = load_extracts(spark, root, ORDER_TABLES)
    # With no material rows to look up, Spark leaves the material join out of the plan.
    items = order_plan.build_process_order(tables | {"mara": tables["mara"].where(F.lit(False))})
    return plan.late_materials_top(items, order_plan.order_materials(tables["mara"]), k=20)


def mrp_controller_ranking(spark: SparkSession, root: str) -> DataFrame:
    """MRP controllers ranked by on-time rate within each system."""
    return plan.mrp_controller_ranking(_process_order(spark, root))


def mto_share_by_plant(spark: SparkSession, root: str) -> DataFrame:
    """Make-to-order share per plant."""
    return plan.mto_share_by_plant(_process_order(spark, root))


def overdue_open_items(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered items past their finish date as of 2024-12-01, per plant."""
    return plan.overdue_open_items(_process_order(spark, root))


def sales_order_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Whether every item serving a sales order was delivered on time."""
    return plan.sales_order_delivery(_process_order(spark, root))


def on_time_by_material_type(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per material type."""
    return plan.on_time_by_material_type(_process_order(spark, root))


def approx_deviation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the deviation per plant."""
    return plan.approx_deviation_quantiles(_process_order(spark, root))


def approx_distinct_materials(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct materials ordered per plant."""
    return plan.approx_distinct_materials(read_extract(spark, root, "afpo"))


def reschedule_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    """Rescheduling of basic finish dates against the original, per order type."""
    return plan.reschedule_by_order_type(read_extract(spark, root, "afko"), read_extract(spark, root, "aufk"))


def lead_time_by_controller(spark: SparkSession, root: str) -> DataFrame:
    """Planned production lead time per MRP controller."""
    return plan.lead_time_by_controller(read_extract(spark, root, "afko"))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders per start month: open, started, finished."""
    return plan.order_status_by_month(read_extract(spark, root, "afko"))


def order_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Referential gaps between the order extracts per system."""
    t = load_extracts(spark, root, ORDER_TABLES)
    return plan.order_completeness(
        t["afko"], t["afpo"], t["aufk"], t["mara"], order_plan.order_materials(t["mara"])
    )


def material_price_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Average standard unit price and coverage per company code and currency."""
    return plan.material_price_by_company(_local_material(spark, root))


def unvalued_material_plants(spark: SparkSession, root: str) -> DataFrame:
    """Local material rows without valuation and the reason."""
    return plan.unvalued_material_plants(_local_material(spark, root))


def inter_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Inter keys rendered from several distinct (system, material, plant) tuples."""
    return plan.inter_key_collisions(_local_material(spark, root))


def material_plant_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of recorded join fan-out in the local material product."""
    return plan.material_plant_fanout(_local_material(spark, root))


def multi_company_areas(spark: SparkSession, root: str) -> DataFrame:
    """Valuation areas mapped to several company codes."""
    return plan.multi_company_areas(material_plan.valuation_areas(read_extract(spark, root, "t001k")))


def cross_system_material_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Active material/plant pairs present in both systems."""
    return plan.cross_system_material_overlap(material_plan.material_plants(read_extract(spark, root, "marc")))


def global_material_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Global material numbers with the local numbers carrying them per system."""
    return plan.global_material_crosswalk(material_plan.active_materials(read_extract(spark, root, "mara")))


def valuation_winner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Valuation groups won by a deleted or split row, with the active winner's price."""
    return plan.valuation_winner_conflicts(read_extract(spark, root, "mbew"))


def global_material_delivery(spark: SparkSession, root: str) -> DataFrame:
    """On-time delivery per global material number across all systems."""
    return plan.global_material_delivery(_process_order(spark, root))


def material_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Unit price range of each global material across systems, per currency."""
    return plan.material_price_spread(_local_material(spark, root))


def cross_system_plant_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Plant codes in both systems with differing names or valuation areas flagged."""
    return plan.cross_system_plant_conflicts(material_plan.plants(read_extract(spark, root, "t001w")))


def extract_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Rows and first and last extraction time per extract table and system."""
    return plan.extract_freshness(load_extracts(spark, root, EXTRACT_SCHEMAS))


# The same results in SQL (DuckDB dialect) ------------------------------------

_PO = f"WITH process_order AS ({PROCESS_ORDER_SQL})"
_LM = f"WITH local_material AS ({LOCAL_MATERIAL_SQL})"


def price_change_by_material(spark: SparkSession, root: str) -> DataFrame:
    """Valuation price movements between successive extracts."""
    return plan.price_change_by_material(spark.read.parquet(extract_path(root, "mbewh")))


def open_order_backlog_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Open order items per plant and planned finish week (as of 2024-12-01)."""
    items = order_plan.order_items(read_extract(spark, root, "afpo"))
    completed = spark.read.parquet(extract_path(root, "afpo_elikz"))
    return plan.open_order_backlog_by_week(items, read_extract(spark, root, "afko"), read_extract(spark, root, "aufk"), completed)


DELIVERY_BUCKET_SUMMARY_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, late_delivery_bucket, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY SOURCE_SYSTEM_ERP) AS share
FROM (SELECT SOURCE_SYSTEM_ERP, late_delivery_bucket, count(*) AS n_rows
      FROM process_order GROUP BY 1, 2)
"""

ON_TIME_RATE_BY_PLANT_MONTH_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, DWERK, CAST(date_trunc('month', LTRMI) AS DATE) AS month,
       count(*) AS n_items, count(*) FILTER (WHERE on_time_flag = 1) AS n_on_time,
       count(*) FILTER (WHERE on_time_flag = 1) / count(*) AS on_time_rate,
       avg(actual_on_time_deviation) AS avg_deviation
FROM process_order WHERE on_time_flag IS NOT NULL GROUP BY 1, 2, 3
"""

LATE_MATERIALS_TOP_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, CAST(rank AS INTEGER) AS rank, MATNR, n_late, n_items FROM (
  SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP ORDER BY n_late DESC, MATNR) AS rank
  FROM (SELECT SOURCE_SYSTEM_ERP, MATNR,
               count(*) FILTER (WHERE actual_on_time_deviation < 0) AS n_late,
               count(actual_on_time_deviation) AS n_items
        FROM process_order WHERE MATNR IS NOT NULL GROUP BY 1, 2)
  WHERE n_late > 0)
WHERE rank <= 20
"""

MRP_CONTROLLER_RANKING_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, DISPO, n_items, on_time_rate,
       CAST(dense_rank() OVER (PARTITION BY SOURCE_SYSTEM_ERP ORDER BY on_time_rate DESC) AS INTEGER) AS rank
FROM (SELECT SOURCE_SYSTEM_ERP, DISPO, count(*) AS n_items,
             count(*) FILTER (WHERE on_time_flag = 1) / count(*) AS on_time_rate
      FROM process_order WHERE on_time_flag IS NOT NULL GROUP BY 1, 2)
"""

MTO_SHARE_BY_PLANT_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, DWERK, count(*) AS n_items,
       count(*) FILTER (WHERE mto_vs_mts_flag = 'MTO') AS n_mto,
       count(*) FILTER (WHERE mto_vs_mts_flag = 'MTO') / count(*) AS mto_share
FROM process_order GROUP BY 1, 2
"""

OVERDUE_OPEN_ITEMS_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, DWERK, count(*) AS n_overdue,
       CAST(max({AS_OF_SQL} - finish_date) AS INTEGER) AS max_days_overdue,
       avg({AS_OF_SQL} - finish_date) AS avg_days_overdue
FROM process_order
WHERE POSNR IS NOT NULL AND LTRMI IS NULL AND finish_date < {AS_OF_SQL}
GROUP BY 1, 2
"""

SALES_ORDER_DELIVERY_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, KDAUF, count(*) AS n_items, count(on_time_flag) AS n_known,
       count(*) FILTER (WHERE on_time_flag = 1) AS n_on_time,
       count(on_time_flag) = count(*) AND count(*) FILTER (WHERE on_time_flag = 1) = count(*)
         AS all_on_time
FROM process_order WHERE KDAUF IS NOT NULL AND trim(KDAUF, ' ') <> ''
GROUP BY 1, 2
"""

ON_TIME_BY_MATERIAL_TYPE_SQL = f"""{_PO}
SELECT SOURCE_SYSTEM_ERP, MTART, count(*) AS n_items,
       count(*) FILTER (WHERE on_time_flag = 1) / count(*) AS on_time_rate,
       avg(actual_on_time_deviation) AS avg_deviation
FROM process_order WHERE on_time_flag IS NOT NULL GROUP BY 1, 2
"""

RESCHEDULE_BY_ORDER_TYPE_SQL = f"""
WITH p AS (
  SELECT k.SOURCE_SYSTEM_ERP, m.AUART, {text_date('k.GLTRP')} AS g,
         {text_date('m.ZZGLTRP_ORIG')} AS o
  FROM afko k JOIN aufk m ON m.SOURCE_SYSTEM_ERP = k.SOURCE_SYSTEM_ERP AND m.AUFNR = k.AUFNR)
SELECT SOURCE_SYSTEM_ERP, AUART, count(*) AS n_orders, count(*) FILTER (WHERE g <> o) AS n_moved,
       avg(CASE WHEN g <> o THEN g - o END) AS avg_shift_days
FROM p WHERE g IS NOT NULL AND o IS NOT NULL GROUP BY 1, 2
"""

LEAD_TIME_BY_CONTROLLER_SQL = f"""
WITH p AS (SELECT SOURCE_SYSTEM_ERP, DISPO, {text_date('GLTRP')} - {text_date('GSTRP')} AS lead
           FROM afko)
SELECT SOURCE_SYSTEM_ERP, DISPO, count(*) AS n_orders, avg(lead) AS avg_lead_days,
       CAST(max(lead) AS INTEGER) AS max_lead_days
FROM p WHERE lead IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
WITH p AS (
  SELECT SOURCE_SYSTEM_ERP, {text_date('GSTRP')} AS s, {text_date('GSTRI')} IS NOT NULL AS started,
         {text_date('GLTRI')} IS NOT NULL AS finished
  FROM afko)
SELECT SOURCE_SYSTEM_ERP, CAST(date_trunc('month', s) AS DATE) AS month, count(*) AS n_orders,
       count(*) FILTER (WHERE started AND NOT finished) AS n_started,
       count(*) FILTER (WHERE finished) AS n_finished,
       count(*) - count(*) FILTER (WHERE started AND NOT finished) - count(*) FILTER (WHERE finished)
         AS n_open
FROM p WHERE s IS NOT NULL GROUP BY 1, 2
"""

ORDER_COMPLETENESS_SQL = f"""
WITH h AS (SELECT DISTINCT SOURCE_SYSTEM_ERP, AUFNR FROM afko),
hi AS (SELECT SOURCE_SYSTEM_ERP,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM afpo p WHERE p.SOURCE_SYSTEM_ERP = h.SOURCE_SYSTEM_ERP AND p.AUFNR = h.AUFNR)) AS headers_without_items,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM aufk m WHERE m.SOURCE_SYSTEM_ERP = h.SOURCE_SYSTEM_ERP AND m.AUFNR = h.AUFNR)) AS headers_without_master
       FROM h GROUP BY 1),
om AS ({ORDER_MATERIALS_SQL}),
it AS (
  SELECT p.SOURCE_SYSTEM_ERP, p.AUFNR, p.POSNR,
         bool_or(NOT EXISTS (SELECT 1 FROM h WHERE h.SOURCE_SYSTEM_ERP = p.SOURCE_SYSTEM_ERP AND h.AUFNR = p.AUFNR)) AS orphan,
         bool_or(p.MATNR IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mara a WHERE a.SOURCE_SYSTEM_ERP = p.SOURCE_SYSTEM_ERP AND a.MATNR = p.MATNR)) AS unknown,
         bool_or(EXISTS (SELECT 1 FROM mara a WHERE a.SOURCE_SYSTEM_ERP = p.SOURCE_SYSTEM_ERP AND a.MATNR = p.MATNR)
                 AND NOT EXISTS (SELECT 1 FROM om WHERE om.SOURCE_SYSTEM_ERP = p.SOURCE_SYSTEM_ERP AND om.MATNR = p.MATNR)) AS inactive
  FROM afpo p GROUP BY 1, 2, 3),
ig AS (SELECT SOURCE_SYSTEM_ERP, count(*) FILTER (WHERE orphan) AS items_without_header,
              count(*) FILTER (WHERE unknown) AS items_unknown_material,
              count(*) FILTER (WHERE inactive) AS items_inactive_material
       FROM it GROUP BY 1)
SELECT coalesce(hi.SOURCE_SYSTEM_ERP, ig.SOURCE_SYSTEM_ERP) AS SOURCE_SYSTEM_ERP,
       coalesce(headers_without_items, 0) AS headers_without_items,
       coalesce(headers_without_master, 0) AS headers_without_master,
       coalesce(items_without_header, 0) AS items_without_header,
       coalesce(items_unknown_material, 0) AS items_unknown_material,
       coalesce(items_inactive_material, 0) AS items_inactive_material
FROM hi FULL OUTER JOIN ig ON hi.SOURCE_SYSTEM_ERP = ig.SOURCE_SYSTEM_ERP
"""

MATERIAL_PRICE_BY_COMPANY_SQL = f"""{_LM}
SELECT SOURCE_SYSTEM_ERP, BUKRS, WAERS, count(*) AS n_rows,
       count(*) FILTER (WHERE STPRS IS NOT NULL AND PEINH > 0) AS n_priced,
       avg(CASE WHEN STPRS IS NOT NULL AND PEINH > 0 THEN STPRS / PEINH END) AS avg_unit_price
FROM local_material GROUP BY 1, 2, 3
"""

UNVALUED_MATERIAL_PLANTS_SQL = f"""{_LM}
SELECT SOURCE_SYSTEM_ERP, MATNR, WERKS,
       CASE WHEN MANDT IS NULL THEN 'no_master' WHEN BWKEY IS NULL THEN 'no_plant'
            ELSE 'no_valuation' END AS reason
FROM local_material WHERE VPRSV IS NULL AND STPRS IS NULL AND VERPR IS NULL
"""

INTER_KEY_COLLISIONS_SQL = f"""{_LM}
SELECT primary_key_inter, n_tuples FROM (
  SELECT primary_key_inter, count(*) AS n_tuples FROM (
    SELECT DISTINCT primary_key_inter, SOURCE_SYSTEM_ERP, MATNR, WERKS FROM local_material)
  GROUP BY 1)
WHERE n_tuples >= 2
"""

MATERIAL_PLANT_FANOUT_SQL = f"""{_LM}
SELECT SOURCE_SYSTEM_ERP, no_of_duplicates, count(*) AS n_rows FROM local_material GROUP BY 1, 2
"""

MULTI_COMPANY_AREAS_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, MANDT, BWKEY, count(DISTINCT BUKRS) AS n_companies,
       min(BUKRS) AS min_bukrs
FROM ({VALUATION_AREAS_SQL}) GROUP BY 1, 2, 3 HAVING count(DISTINCT BUKRS) >= 2
"""

CROSS_SYSTEM_MATERIAL_OVERLAP_SQL = f"""
SELECT MATNR, WERKS FROM ({MATERIAL_PLANTS_SQL}) WHERE SOURCE_SYSTEM_ERP = 'ERP_A' AND MATNR IS NOT NULL
INTERSECT
SELECT MATNR, WERKS FROM ({MATERIAL_PLANTS_SQL}) WHERE SOURCE_SYSTEM_ERP = 'ERP_B' AND MATNR IS NOT NULL
"""

GLOBAL_MATERIAL_CROSSWALK_SQL = f"""
SELECT global_material_number,
       count(DISTINCT MATNR) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_A') AS n_local_a,
       count(DISTINCT MATNR) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_B') AS n_local_b,
       min(MATNR) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_A') AS min_matnr_a,
       min(MATNR) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_B') AS min_matnr_b,
       count(DISTINCT MATNR) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_A') > 0
         AND count(DISTINCT MATNR) FILTER (WHERE SOURCE_SYSTEM_ERP = 'ERP_B') > 0 AS in_both
FROM ({ACTIVE_MATERIALS_SQL}) WHERE global_material_number IS NOT NULL GROUP BY 1
"""

_WINNER_ORDER = "LAEPR DESC NULLS LAST, " + nulls_last(
    ["MANDT", "VPRSV", "VERPR", "STPRS", "PEINH", "BKLAS", "LVORM", "BWTAR"]
)

VALUATION_WINNER_CONFLICTS_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, MATNR, BWKEY
                                   ORDER BY {_WINNER_ORDER}) AS rn FROM mbew) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, MATNR, BWKEY
                                   ORDER BY {_WINNER_ORDER}) AS rn
                     FROM mbew WHERE LVORM IS NULL AND BWTAR IS NULL) WHERE rn = 1)
SELECT d.SOURCE_SYSTEM_ERP, d.MATNR, d.BWKEY, d.LVORM IS NOT NULL AS winner_deleted,
       d.BWTAR IS NOT NULL AS winner_split, d.STPRS AS default_stprs, a.STPRS AS active_stprs
FROM d LEFT JOIN a ON a.SOURCE_SYSTEM_ERP = d.SOURCE_SYSTEM_ERP
                  AND a.MATNR = d.MATNR AND a.BWKEY = d.BWKEY
WHERE d.LVORM IS NOT NULL OR d.BWTAR IS NOT NULL
"""

GLOBAL_MATERIAL_DELIVERY_SQL = f"""{_PO}
SELECT global_material_number, count(DISTINCT SOURCE_SYSTEM_ERP) AS n_systems, count(*) AS n_items,
       count(*) FILTER (WHERE on_time_flag = 1) AS n_on_time,
       count(*) FILTER (WHERE on_time_flag = 1) / count(*) AS on_time_rate,
       avg(actual_on_time_deviation) AS avg_deviation
FROM process_order
WHERE global_material_number IS NOT NULL AND on_time_flag IS NOT NULL
GROUP BY 1
"""

MATERIAL_PRICE_SPREAD_SQL = f"""{_LM},
p AS (SELECT *, STPRS / PEINH AS unit_price FROM local_material
      WHERE global_material_number IS NOT NULL AND WAERS IS NOT NULL AND STPRS IS NOT NULL AND PEINH > 0)
SELECT global_material_number, WAERS, count(DISTINCT SOURCE_SYSTEM_ERP) AS n_systems,
       count(*) AS n_rows, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       CASE WHEN min(unit_price) > 0 THEN max(unit_price) / min(unit_price) END AS spread_ratio
FROM p GROUP BY 1, 2
"""

CROSS_SYSTEM_PLANT_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT SOURCE_SYSTEM_ERP, WERKS, NAME1, BWKEY FROM t001w)
SELECT a.WERKS, a.NAME1 AS name_a, b.NAME1 AS name_b, a.BWKEY AS bwkey_a, b.BWKEY AS bwkey_b,
       a.NAME1 IS NOT DISTINCT FROM b.NAME1 AS same_name,
       a.BWKEY IS NOT DISTINCT FROM b.BWKEY AS same_area
FROM p a JOIN p b ON a.WERKS = b.WERKS
WHERE a.SOURCE_SYSTEM_ERP = 'ERP_A' AND b.SOURCE_SYSTEM_ERP = 'ERP_B'
"""

EXTRACT_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, SOURCE_SYSTEM_ERP, count(*) AS n_rows, "
    f"CAST(timezone('UTC', min(extracted_at)) AS TIMESTAMP) AS first_extracted_at, "
    f"CAST(timezone('UTC', max(extracted_at)) AS TIMESTAMP) AS last_extracted_at FROM {t} GROUP BY 1, 2"
    for t, declared in EXTRACT_SCHEMAS.items()
    if "extracted_at" in declared.fieldNames()
)

PRICE_CHANGE_BY_MATERIAL_SQL = """
WITH p AS (SELECT DISTINCT SOURCE_SYSTEM_ERP, MATNR, BWKEY, extract_date,
                  CASE VPRSV WHEN 'S' THEN STPRS WHEN 'V' THEN VERPR END AS price, PEINH FROM mbewh),
k AS (SELECT *, price / PEINH AS unit_price FROM p
      WHERE price IS NOT NULL AND CAST(price AS VARCHAR) NOT IN ('nan', '-nan')
        AND PEINH > 0 AND CAST(PEINH AS VARCHAR) NOT IN ('nan', '-nan')),
w AS (SELECT *, lag(extract_date) OVER o AS previous_date, lag(unit_price) OVER o AS previous_price
      FROM k WINDOW o AS (PARTITION BY SOURCE_SYSTEM_ERP, MATNR, BWKEY ORDER BY extract_date))
SELECT SOURCE_SYSTEM_ERP, MATNR, BWKEY, extract_date, previous_date, previous_price, unit_price,
       CASE WHEN previous_price <> 0 THEN unit_price / previous_price - 1 END AS change_ratio
FROM w WHERE abs(unit_price - previous_price) > 1e-6 * greatest(abs(unit_price), abs(previous_price))
"""

OPEN_ORDER_BACKLOG_BY_WEEK_SQL = f"""
WITH i AS ({ORDER_ITEMS_SQL}),
f AS (SELECT h.SOURCE_SYSTEM_ERP, h.AUFNR, min({text_date('ERDAT')}) AS created,
             max(coalesce({text_date('ZZGLTRP_ORIG')}, {text_date('GLTRP')})) AS finish
      FROM afko h LEFT JOIN aufk m ON h.SOURCE_SYSTEM_ERP = m.SOURCE_SYSTEM_ERP AND h.AUFNR = m.AUFNR GROUP BY 1, 2)
SELECT i.SOURCE_SYSTEM_ERP, DWERK, CAST(date_trunc('week', finish) AS DATE) AS week, count(*) AS n_items,
       count(DISTINCT i.AUFNR) AS n_orders, count(*) FILTER (WHERE finish < DATE '2024-12-01') AS n_overdue
FROM i JOIN f ON i.SOURCE_SYSTEM_ERP = f.SOURCE_SYSTEM_ERP AND i.AUFNR = f.AUFNR
WHERE (created IS NULL OR created < DATE '2024-12-01')
  AND NOT EXISTS (SELECT 1 FROM afpo_elikz e
                  WHERE e.SOURCE_SYSTEM_ERP = i.SOURCE_SYSTEM_ERP AND e.AUFNR = i.AUFNR AND e.POSNR = i.POSNR
                    AND e.ELIKZ = 'X' AND (completed_at IS NULL OR epoch_us(completed_at) < epoch_us(TIMESTAMP '2024-12-01')))
GROUP BY 1, 2, 3
"""
