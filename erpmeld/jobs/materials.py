"""Material jobs: the local material product and its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpmeld.columns import MATERIAL_TABLES
from erpmeld.jobs.sqltext import live_old_number, nulls_last
from erpmeld.plans import materials as plan
from erpmeld.session import work_dir
from erpmeld.sources.extracts import load_extracts, read_extract
from erpmeld.sources.products import read_product, write_product


def local_material(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Local material product for every system in the extracts.

    Writes one folder per system below ``output_root``, replacing earlier
    output, and returns the rows read back.  Without ``output_root`` they go to
    a new folder under the session's shared checkpoint location.
    """
    tables = load_extracts(spark, root, MATERIAL_TABLES)
    target = output_root or work_dir(spark, "local-material")
    write_product(plan.build_local_material(tables), target, "local_material", tables["marc"])
    return read_product(spark, target, "local_material")


def material_integration(spark: SparkSession, root: str) -> DataFrame:
    """Joined material rows before keys and survivor selection."""
    return plan.build_material_integration(load_extracts(spark, root, MATERIAL_TABLES))


def active_materials(spark: SparkSession, root: str) -> DataFrame:
    """Live general material data with the global number under a canonical name."""
    return plan.active_materials(read_extract(spark, root, "mara"))


def valuations(spark: SparkSession, root: str) -> DataFrame:
    """One valuation per system, material and area; deleted and split rows compete."""
    return plan.valuations(read_extract(spark, root, "mbew"))


def active_valuations(spark: SparkSession, root: str) -> DataFrame:
    """One valuation per system, material and area among active, unsplit rows."""
    return plan.valuations(read_extract(spark, root, "mbew"), active_only=True)


def material_plants(spark: SparkSession, root: str) -> DataFrame:
    """Active material/plant pairs per system, each once."""
    return plan.material_plants(read_extract(spark, root, "marc"))


def material_plants_all(spark: SparkSession, root: str) -> DataFrame:
    """Active material/plant rows without deduplication."""
    return plan.material_plants(read_extract(spark, root, "marc"), deduplicate=False)


def plants(spark: SparkSession, root: str) -> DataFrame:
    """Plant lookup rows."""
    return plan.plants(read_extract(spark, root, "t001w"))


def valuation_areas(spark: SparkSession, root: str) -> DataFrame:
    """Complete valuation-area rows, each once."""
    return plan.valuation_areas(read_extract(spark, root, "t001k"))


def global_material_master(spark: SparkSession, root: str) -> DataFrame:
    """Harmonized material master: one record per global material number, with its conflicts."""
    return plan.global_material_master(read_extract(spark, root, "mara"))


def company_codes(spark: SparkSession, root: str) -> DataFrame:
    """Company code to currency lookup."""
    return plan.company_codes(read_extract(spark, root, "t001"))


ACTIVE_MATERIALS_SQL = f"""
SELECT SOURCE_SYSTEM_ERP, MANDT, MATNR, MEINS, ZZMDGM AS global_material_number
FROM mara
WHERE {live_old_number()} AND (LVORM IS NULL OR regexp_full_match(LVORM, ' *'))
"""

_VALUATION_ORDER = "LAEPR DESC NULLS LAST, " + nulls_last(
    ["MANDT", "VPRSV", "VERPR", "STPRS", "PEINH", "BKLAS", "LVORM", "BWTAR"]
)


def _valuations_sql(where: str) -> str:
    return f"""
SELECT SOURCE_SYSTEM_ERP, MANDT, MATNR, BWKEY, VPRSV, VERPR, STPRS, PEINH, BKLAS
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY SOURCE_SYSTEM_ERP, MATNR, BWKEY ORDER BY {_VALUATION_ORDER}) AS rn
  FROM mbew {where}
) WHERE rn = 1
"""


VALUATIONS_SQL = _valuations_sql("")
ACTIVE_VALUATIONS_SQL = _valuations_sql("WHERE LVORM IS NULL AND BWTAR IS NULL")

MATERIAL_PLANTS_SQL = """
SELECT DISTINCT SOURCE_SYSTEM_ERP, MATNR, WERKS FROM marc WHERE LVORM IS NULL
"""

MATERIAL_PLANTS_ALL_SQL = """
SELECT SOURCE_SYSTEM_ERP, MATNR, WERKS FROM marc WHERE LVORM IS NULL
"""

PLANTS_SQL = "SELECT SOURCE_SYSTEM_ERP, MANDT, WERKS, BWKEY, NAME1 FROM t001w"

VALUATION_AREAS_SQL = """
SELECT DISTINCT SOURCE_SYSTEM_ERP, MANDT, BWKEY, BUKRS FROM t001k
WHERE MANDT IS NOT NULL AND BWKEY IS NOT NULL AND BUKRS IS NOT NULL
"""

COMPANY_CODES_SQL = "SELECT SOURCE_SYSTEM_ERP, MANDT, BUKRS, WAERS FROM t001"

MATERIAL_INTEGRATION_SQL = f"""
WITH mp AS ({MATERIAL_PLANTS_SQL}),
am AS ({ACTIVE_MATERIALS_SQL}),
pl AS ({PLANTS_SQL}),
va AS ({VALUATIONS_SQL}),
ar AS ({VALUATION_AREAS_SQL}),
cc AS ({COMPANY_CODES_SQL})
SELECT am.MANDT, ar.BUKRS, pl.BWKEY, mp.MATNR, mp.WERKS, mp.SOURCE_SYSTEM_ERP, am.MEINS,
       am.global_material_number, pl.NAME1, va.VPRSV, va.VERPR, va.STPRS, va.PEINH, va.BKLAS,
       cc.WAERS
FROM mp
LEFT JOIN am ON am.SOURCE_SYSTEM_ERP = mp.SOURCE_SYSTEM_ERP AND am.MATNR = mp.MATNR
LEFT JOIN pl ON pl.SOURCE_SYSTEM_ERP = mp.SOURCE_SYSTEM_ERP AND pl.MANDT = am.MANDT
            AND pl.WERKS = mp.WERKS
LEFT JOIN va ON va.SOURCE_SYSTEM_ERP = mp.SOURCE_SYSTEM_ERP AND va.MANDT = am.MANDT
            AND va.MATNR = mp.MATNR AND va.BWKEY = pl.BWKEY
LEFT JOIN ar ON ar.SOURCE_SYSTEM_ERP = mp.SOURCE_SYSTEM_ERP AND ar.MANDT = am.MANDT
            AND ar.BWKEY = pl.BWKEY
LEFT JOIN cc ON cc.SOURCE_SYSTEM_ERP = mp.SOURCE_SYSTEM_ERP AND cc.MANDT = am.MANDT
            AND cc.BUKRS = ar.BUKRS
"""

_LOCAL_MATERIAL_ORDER = nulls_last(
    [
        "MANDT", "BUKRS", "BWKEY", "MEINS", "global_material_number", "NAME1", "VPRSV",
        "VERPR", "STPRS", "PEINH", "BKLAS", "WAERS", "mtl_plant_emd", "global_mtl_id",
        "primary_key_intra", "primary_key_inter", "no_of_duplicates",
    ]
)

LOCAL_MATERIAL_SQL = f"""
WITH j AS ({MATERIAL_INTEGRATION_SQL}),
d AS (
  SELECT *, concat_ws('-', WERKS, NAME1) AS mtl_plant_emd,
         coalesce(MATNR, global_material_number) AS global_mtl_id,
         concat_ws('-', MATNR, WERKS) AS primary_key_intra,
         concat_ws('-', SOURCE_SYSTEM_ERP, MATNR, WERKS) AS primary_key_inter,
         count(MATNR) OVER (PARTITION BY SOURCE_SYSTEM_ERP, MATNR, WERKS) AS no_of_duplicates
  FROM j)
SELECT MANDT, BUKRS, BWKEY, MATNR, WERKS, SOURCE_SYSTEM_ERP, MEINS, global_material_number,
       NAME1, VPRSV, VERPR, STPRS, PEINH, BKLAS, WAERS, mtl_plant_emd, global_mtl_id,
       primary_key_intra, primary_key_inter, no_of_duplicates
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY SOURCE_SYSTEM_ERP, MATNR, WERKS ORDER BY {_LOCAL_MATERIAL_ORDER}) AS rn
  FROM d
) WHERE rn = 1
"""

_MASTER_ATTRIBUTES = ("MTART", "MATKL", "MEINS", "net_weight_kg")

GLOBAL_MATERIAL_MASTER_SQL = f"""
WITH r AS (
  SELECT ZZMDGM AS global_material_number, SOURCE_SYSTEM_ERP, MTART, MATKL, upper(MEINS) AS MEINS,
         CASE WHEN CAST(NTGEW AS VARCHAR) IN ('nan', '-nan') THEN NULL
              WHEN GEWEI = 'KG' THEN NTGEW WHEN GEWEI = 'G' THEN NTGEW / 1000 END AS net_weight_kg
  FROM mara WHERE {live_old_number()} AND (LVORM IS NULL OR trim(LVORM, ' ') = '') AND ZZMDGM IS NOT NULL)
SELECT global_material_number, count(DISTINCT SOURCE_SYSTEM_ERP) AS n_systems,
       {", ".join(f"first({c} ORDER BY SOURCE_SYSTEM_ERP, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _MASTER_ATTRIBUTES)},
       concat_ws(',', {", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _MASTER_ATTRIBUTES[:3])},
                 CASE WHEN round(max(net_weight_kg) - min(net_weight_kg), 9) > 0.001 THEN 'net_weight_kg' END) AS conflicts
FROM r GROUP BY 1
"""
