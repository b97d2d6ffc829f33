"""Column names and declared schemas of the extracts and the data products.

The column names are the data contract shared with the ERP extracts (SAP table
and field names) and with the consumers of the products, so they are kept
verbatim.  Types are fixed here once, at load time, instead of being inferred
from every file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SYSTEM = "SOURCE_SYSTEM_ERP"

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
}


def schema(spec: str) -> StructType:
    """Build a nullable ``StructType`` from ``"NAME type, NAME type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def names(struct: StructType) -> list[str]:
    return [f.name for f in struct.fields]


# Raw extracts, one table per SAP table; every row carries its source system.
EXTRACT_SCHEMAS: dict[str, StructType] = {
    "mara": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, MATNR string, ERSDA string, MTART string, "
        "MATKL string, MEINS string, BISMT string, LVORM string, ZZMDGM string, NTGEW double, "
        "BRGEW double, GEWEI string, ZZPCKQTY double, ZZPKGDESC string"
    ),
    "marc": schema(
        "SOURCE_SYSTEM_ERP string, MATNR string, WERKS string, LVORM string, MMSTA string, "
        "DISPO string, BESKZ string, EISBE double, extracted_at timestamp"
    ),
    "mbew": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, MATNR string, BWKEY string, BWTAR string, "
        "LVORM string, VPRSV string, VERPR double, STPRS double, PEINH double, BKLAS string, "
        "LAEPR double, extracted_at timestamp"
    ),
    "t001w": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, WERKS string, BWKEY string, NAME1 string, "
        "LAND1 string"
    ),
    "t001k": schema("SOURCE_SYSTEM_ERP string, MANDT string, BWKEY string, BUKRS string"),
    "t001": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, BUKRS string, BUTXT string, WAERS string, "
        "LAND1 string"
    ),
    "afko": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, AUFNR string, GLTRP string, GSTRP string, "
        "FTRMS string, GLTRS string, GSTRS string, GSTRI string, GETRI string, GLTRI string, "
        "FTRMI string, FTRMP string, DISPO string, FEVOR string, PLGRP string, FHORI string, "
        "AUFPL string, GAMNG double, GMEIN string, extracted_at timestamp"
    ),
    "afpo": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, AUFNR string, POSNR string, DWERK string, "
        "MATNR string, MEINS string, KDAUF string, KDPOS string, LTRMI string, PSMNG double, "
        "WEMNG double, extracted_at timestamp"
    ),
    "aufk": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, AUFNR string, OBJNR string, AUART string, "
        "ERNAM string, ERDAT string, KTEXT string, ZZGLTRP_ORIG string, ZZPRO_TEXT string, "
        "extracted_at timestamp"
    ),
    "cdpos": schema(
        "SOURCE_SYSTEM_ERP string, MANDT string, OBJECTCLAS string, OBJECTID string, "
        "CHANGENR string, TABNAME string, TABKEY string, FNAME string, CHNGIND string, "
        "VALUE_NEW string, VALUE_OLD string, OBJNR string, USERNAME string, "
        "changed_at timestamp, extracted_at timestamp"
    ),
}

MATERIAL_TABLES = ("marc", "mara", "t001w", "mbew", "t001k", "t001")
ORDER_TABLES = ("afko", "afpo", "aufk", "mara")

# Text date columns of the order extracts, as the extracts deliver them.
AFKO_DATES = ["GLTRP", "GSTRP", "FTRMS", "GLTRS", "GSTRS", "GSTRI", "GETRI", "GLTRI", "FTRMI"]
AFPO_DATES = ["LTRMI"]
AUFK_DATES = ["ERDAT", "ZZGLTRP_ORIG"]
TEXT_DATE_COLUMNS = {"afko": AFKO_DATES, "afpo": AFPO_DATES, "aufk": AUFK_DATES}

# The same tables once landed: text dates are dates.
LANDED_SCHEMAS: dict[str, StructType] = {
    table: StructType(
        [
            StructField(f.name, DateType() if f.name in TEXT_DATE_COLUMNS.get(table, ()) else f.dataType, True)
            for f in declared.fields
        ]
    )
    for table, declared in EXTRACT_SCHEMAS.items()
}

MATERIAL_INTEGRATION_SCHEMA = schema(
    "MANDT string, BUKRS string, BWKEY string, MATNR string, WERKS string, "
    "SOURCE_SYSTEM_ERP string, MEINS string, global_material_number string, NAME1 string, "
    "VPRSV string, VERPR double, STPRS double, PEINH double, BKLAS string, WAERS string"
)

LOCAL_MATERIAL_SCHEMA = StructType(
    MATERIAL_INTEGRATION_SCHEMA.fields
    + schema(
        "mtl_plant_emd string, global_mtl_id string, primary_key_intra string, "
        "primary_key_inter string, no_of_duplicates bigint"
    ).fields
)

ORDER_HEADER_SCHEMA = schema(
    "SOURCE_SYSTEM_ERP string, MANDT string, AUFNR string, GLTRP date, GSTRP date, "
    "FTRMS date, GLTRS date, GSTRS date, GSTRI date, GETRI date, GLTRI date, FTRMI date, "
    "FTRMP string, DISPO string, FEVOR string, PLGRP string, FHORI string, AUFPL string, "
    "start_date date, finish_date date"
)

ORDER_ITEM_SCHEMA = schema(
    "SOURCE_SYSTEM_ERP string, AUFNR string, POSNR string, DWERK string, MATNR string, "
    "MEINS string, KDAUF string, KDPOS string, LTRMI date"
)

ORDER_MASTER_SCHEMA = schema(
    "SOURCE_SYSTEM_ERP string, AUFNR string, OBJNR string, ERDAT date, ERNAM string, "
    "AUART string, ZZGLTRP_ORIG date, ZZPRO_TEXT string"
)

ORDER_INTEGRATION_SCHEMA = schema(
    "MATNR string, AUFNR string, SOURCE_SYSTEM_ERP string, MANDT string, GLTRP date, "
    "GSTRP date, FTRMS date, GLTRS date, GSTRS date, GSTRI date, GETRI date, GLTRI date, "
    "FTRMI date, FTRMP string, DISPO string, FEVOR string, PLGRP string, FHORI string, "
    "AUFPL string, start_date date, finish_date date, POSNR string, DWERK string, "
    "MEINS string, KDAUF string, KDPOS string, LTRMI date, OBJNR string, ERDAT date, "
    "ERNAM string, AUART string, ZZGLTRP_ORIG date, ZZPRO_TEXT string, "
    "global_material_number string, NTGEW double, MTART string"
)

PROCESS_ORDER_SCHEMA = StructType(
    ORDER_INTEGRATION_SCHEMA.fields
    + schema(
        "primary_key_intra string, primary_key_inter string, on_time_flag int, "
        "actual_on_time_deviation int, late_delivery_bucket string, mto_vs_mts_flag string, "
        "order_finish_timestamp timestamp, order_start_timestamp timestamp"
    ).fields
)

CHANGE_COLUMNS_SCHEMA = schema(
    "CHANGENR string, TABNAME string, FNAME string, CHNGIND string, VALUE_NEW string, "
    "VALUE_OLD string, changed_at timestamp"
)

PROCESS_ORDER_WITH_CHANGES_SCHEMA = StructType(
    PROCESS_ORDER_SCHEMA.fields + CHANGE_COLUMNS_SCHEMA.fields
)

PRODUCT_SCHEMAS: dict[str, StructType] = {
    "local_material": LOCAL_MATERIAL_SCHEMA,
    "process_order": PROCESS_ORDER_SCHEMA,
}

# Each product's primary keys: within one system and across systems.
PRODUCT_KEYS = ("primary_key_intra", "primary_key_inter")
