"""Jobs on production over time: load, earlier plans, delays and value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmeld.columns import MATERIAL_TABLES, ORDER_TABLES
from erpmeld.jobs.materials import LOCAL_MATERIAL_SQL
from erpmeld.jobs.orders import ORDER_ITEMS_SQL, PROCESS_ORDER_SQL
from erpmeld.jobs.sqltext import AS_OF_SQL, nulls_last, text_date
from erpmeld.jobs.streams import ORDER_ITEMS_UPSERT_SQL
from erpmeld.plans import production as plan
from erpmeld.plans.materials import build_local_material
from erpmeld.plans.orders import build_process_order
from erpmeld.sources.extracts import load_extracts, read_extract


def work_in_process_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and items in process per plant and calendar day up to 2024-12-01, for capacity planning."""
    return plan.work_in_process(read_extract(spark, root, "afko"), read_extract(spark, root, "afpo"))


def order_plan_as_of(spark: SparkSession, root: str, moment: str = "2024-07-01") -> DataFrame:
    """Every order's planned dates, quantity and controller as they stood at a moment (00:00 UTC)."""
    return plan.plan_as_of(*(read_extract(spark, root, t) for t in ("afko", "aufk", "cdpos")), moment=moment)


def delay_by_phase(spark: SparkSession, root: str) -> DataFrame:
    """Where delivered items lost their days, per plant and month."""
    return plan.delay_by_phase(build_process_order(load_extracts(spark, root, ORDER_TABLES)))


def production_value_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Value of finished production per company code, currency and month."""
    materials = build_local_material(load_extracts(spark, root, MATERIAL_TABLES))
    return plan.production_value(read_extract(spark, root, "afpo"), materials)


def material_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Materials of each company code classed by their share of production value, to decide which ones to watch."""
    materials = build_local_material(load_extracts(spark, root, MATERIAL_TABLES))
    return plan.abc_classes(read_extract(spark, root, "afpo"), materials)


WORK_IN_PROCESS_BY_DAY_SQL = f"""
WITH i AS ({ORDER_ITEMS_SQL}),
h AS (SELECT SOURCE_SYSTEM_ERP, AUFNR, {text_date('GSTRI')} AS s, {text_date('GLTRI')} AS f FROM afko),
d AS (SELECT DISTINCT SOURCE_SYSTEM_ERP, AUFNR,
             CAST(unnest(generate_series(s, least(coalesce(f, {AS_OF_SQL}), {AS_OF_SQL}), INTERVAL 1 DAY)) AS DATE) AS day
      FROM h WHERE s IS NOT NULL AND (f IS NULL OR f >= s))
SELECT i.SOURCE_SYSTEM_ERP, i.DWERK, d.day, count(*) AS n_items, count(DISTINCT i.AUFNR) AS n_orders
FROM i JOIN d USING (SOURCE_SYSTEM_ERP, AUFNR) GROUP BY 1, 2, 3
"""

_FIELDS = ", ".join(plan.PLAN_FIELDS)
_SINCE = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"


def _field_then(field: str, old: str, now: str) -> str:
    return f"CASE WHEN {field}_c.AUFNR IS NOT NULL THEN {old} ELSE {now} END AS {field}"


ORDER_PLAN_AS_OF_SQL = f"""
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, AUFNR
                                  ORDER BY extracted_at DESC, {nulls_last(plan.PLAN_FIELDS)}) AS rn FROM afko) WHERE rn = 1),
m AS (SELECT SOURCE_SYSTEM_ERP, AUFNR, min({text_date('ERDAT')}) AS created FROM aufk GROUP BY 1, 2),
c AS (SELECT SOURCE_SYSTEM_ERP, OBJECTID AS AUFNR, FNAME, VALUE_OLD FROM (
        SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM_ERP, OBJECTID, FNAME
                                     ORDER BY changed_at, CHANGENR, VALUE_OLD NULLS LAST) AS rn
        FROM cdpos WHERE TABNAME = 'AFKO' AND FNAME IN ('GLTRP', 'GSTRP', 'GAMNG', 'DISPO') AND timezone('UTC', changed_at) >= timezone('UTC', {_SINCE}))
      WHERE rn = 1)
SELECT h.SOURCE_SYSTEM_ERP, h.AUFNR,
       {_field_then('GLTRP', text_date('GLTRP_c.VALUE_OLD'), text_date('h.GLTRP'))},
       {_field_then('GSTRP', text_date('GSTRP_c.VALUE_OLD'), text_date('h.GSTRP'))},
       {_field_then('GAMNG', 'TRY_CAST(GAMNG_c.VALUE_OLD AS DOUBLE)', 'h.GAMNG')},
       {_field_then('DISPO', 'DISPO_c.VALUE_OLD', 'h.DISPO')},
       {' + '.join(f"CAST({f}_c.AUFNR IS NOT NULL AS INTEGER)" for f in plan.PLAN_FIELDS)} AS n_undone
FROM h LEFT JOIN m USING (SOURCE_SYSTEM_ERP, AUFNR)
{' '.join(f"LEFT JOIN c {f}_c ON {f}_c.SOURCE_SYSTEM_ERP = h.SOURCE_SYSTEM_ERP AND {f}_c.AUFNR = h.AUFNR AND {f}_c.FNAME = '{f}'" for f in plan.PLAN_FIELDS)}
WHERE created IS NULL OR created < DATE '2024-07-01'
"""

DELAY_BY_PHASE_SQL = f"""
WITH p AS (SELECT *, GLTRP IS NOT NULL AND GSTRP IS NOT NULL AND GSTRI IS NOT NULL AND GLTRI IS NOT NULL AS ok
           FROM ({PROCESS_ORDER_SQL}) WHERE actual_on_time_deviation IS NOT NULL)
SELECT SOURCE_SYSTEM_ERP, DWERK, CAST(date_trunc('month', LTRMI) AS DATE) AS month, count(*) AS n_items,
       count(*) FILTER (WHERE ok) AS n_explained, avg(GLTRP - ZZGLTRP_ORIG) FILTER (WHERE ok) AS avg_replanning,
       avg(GSTRI - GSTRP) FILTER (WHERE ok) AS avg_start,
       avg((GLTRI - GSTRI) - (GLTRP - GSTRP)) FILTER (WHERE ok) AS avg_production,
       avg(LTRMI - GLTRI) FILTER (WHERE ok) AS avg_receipt, avg(LTRMI - ZZGLTRP_ORIG) FILTER (WHERE ok) AS avg_delay
FROM p GROUP BY 1, 2, 3
"""


def _number(column: str) -> str:
    return f"CASE WHEN CAST({column} AS VARCHAR) NOT IN ('nan', '-nan') THEN {column} END"


_VALUED_ITEMS = f"""
WITH i AS (SELECT * FROM ({ORDER_ITEMS_UPSERT_SQL}) WHERE LTRMI IS NOT NULL),
m AS ({LOCAL_MATERIAL_SQL}),
v AS (SELECT i.SOURCE_SYSTEM_ERP, m.BUKRS, m.WAERS, i.MATNR, CAST(date_trunc('month', i.LTRMI) AS DATE) AS month,
             CASE WHEN {_number('m.PEINH')} > 0 AND m.WAERS IS NOT NULL AND upper(i.MEINS) = upper(m.MEINS)
                  THEN {_number('i.WEMNG')} * (CASE m.VPRSV WHEN 'S' THEN {_number('m.STPRS')} WHEN 'V' THEN {_number('m.VERPR')} END
                                                  / m.PEINH) END AS worth
      FROM i LEFT JOIN m ON m.SOURCE_SYSTEM_ERP = i.SOURCE_SYSTEM_ERP AND m.MATNR = i.MATNR AND m.WERKS = i.DWERK)"""

PRODUCTION_VALUE_BY_COMPANY_SQL = f"""{_VALUED_ITEMS}
SELECT SOURCE_SYSTEM_ERP, BUKRS, WAERS, month, count(*) AS n_items, count(worth) AS n_valued, sum(worth) AS production_value
FROM v GROUP BY 1, 2, 3, 4
"""

MATERIAL_ABC_CLASSES_SQL = f"""{_VALUED_ITEMS},
w AS (SELECT SOURCE_SYSTEM_ERP, BUKRS, WAERS, MATNR, sum(worth) AS production_value FROM v WHERE worth IS NOT NULL GROUP BY 1, 2, 3, 4),
c AS (SELECT *, sum(greatest(production_value, 0)) OVER (PARTITION BY SOURCE_SYSTEM_ERP, BUKRS, WAERS) AS total,
             coalesce(sum(greatest(production_value, 0)) OVER (PARTITION BY SOURCE_SYSTEM_ERP, BUKRS, WAERS ORDER BY production_value DESC
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS higher FROM w)
SELECT SOURCE_SYSTEM_ERP, BUKRS, WAERS, MATNR, production_value,
       CASE WHEN production_value > 0 THEN production_value / total ELSE 0.0::DOUBLE END AS share,
       CASE WHEN production_value > 0 AND higher < 0.8 * total THEN 'A' WHEN production_value > 0 AND higher < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""
