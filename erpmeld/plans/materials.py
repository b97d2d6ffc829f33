"""Local material product: one row per system, material and plant.

Steps, each a lazy DataFrame function:

* ``active_materials``      general material data of live materials (MARA)
* ``rank_valuations``       valuation winners per material and area (MBEW)
* ``material_plants``       active material/plant pairs (MARC)
* ``plants``                plant -> valuation area and name (T001W)
* ``valuation_areas``       valuation area -> company code (T001K)
* ``company_codes``         company code -> currency (T001)
* ``integrate_materials``   the left-join chain starting from material plants
* ``finish_local_material`` keys, labels, group sizes and the survivor row

The three configuration lookups (T001W, T001K, T001) are small, fixed-size
tables; Spark broadcasts them under its size threshold.  MARA and MBEW grow
with the data and are broadcast only when their size estimate allows it,
otherwise joined by sort-merge with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpmeld.columns import LOCAL_MATERIAL_SCHEMA, MATERIAL_INTEGRATION_SCHEMA, SYSTEM, names
from erpmeld.functions.keys import global_material_id, inter_key, intra_key, plant_label
from erpmeld.functions.predicates import all_present, has_live_old_number, not_deleted
from erpmeld.operators.dedup import ascending_nulls_last, first_per_key

VALUATION_COLUMNS = [SYSTEM, "MANDT", "MATNR", "BWKEY", "VPRSV", "VERPR", "STPRS", "PEINH", "BKLAS"]
# Tie-breakers among valuation rows with equal LAEPR, in this order.
VALUATION_TIES = ["MANDT", "VPRSV", "VERPR", "STPRS", "PEINH", "BKLAS"]


def active_materials(
    mara: DataFrame, global_number_col: str = "ZZMDGM", blank_is_active: bool = True
) -> DataFrame:
    """Live MARA rows with the system's global material number under a canonical name.

    Live: the old material number is not a retirement marker, and the
    deletion flag is null (or, with ``blank_is_active``, empty or spaces).
    Exact repeats stay.
    """
    return mara.where(
        has_live_old_number("BISMT") & not_deleted("LVORM", blank_is_active=blank_is_active)
    ).select(
        SYSTEM, "MANDT", "MATNR", "MEINS", F.col(global_number_col).alias("global_material_number")
    )


def rank_valuations(mbew: DataFrame, active_only: bool = False) -> DataFrame:
    """The winning MBEW row per (system, material, valuation area), all columns kept.

    Winner: highest LAEPR (null below every number), then the smallest
    (MANDT, VPRSV, VERPR, STPRS, PEINH, BKLAS), nulls last.  By default every
    row competes, deleted and split-valuated rows included; ``active_only``
    lets only rows with null LVORM and null BWTAR compete.
    """
    rows = mbew.where(F.col("LVORM").isNull() & F.col("BWTAR").isNull()) if active_only else mbew
    order = [F.col("LAEPR").desc_nulls_last()] + ascending_nulls_last(
        VALUATION_TIES + ["LVORM", "BWTAR"]
    )
    return first_per_key(rows, [SYSTEM, "MATNR", "BWKEY"], order)


def valuations(mbew: DataFrame, active_only: bool = False) -> DataFrame:
    """One valuation per system, material and valuation area (see ``rank_valuations``)."""
    return rank_valuations(mbew, active_only=active_only).select(*VALUATION_COLUMNS)


def material_plants(marc: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Active (null LVORM) material/plant pairs; each pair once unless switched off.

    A null material stays as its own value.  The plants of a material are
    gathered as a set: every task removes repeats before the shuffle, so a
    set is bounded by the number of plants, also that of the null material.
    The one shuffle by (system, material) serves the material-master join too.
    """
    rows = marc.where(not_deleted("LVORM")).select(SYSTEM, "MATNR", "WERKS")
    if not deduplicate:
        return rows
    # A set leaves out nulls but keeps structs that hold one.
    plants_of = rows.groupBy(SYSTEM, "MATNR").agg(F.collect_set(F.struct("WERKS")).alias("plants"))
    return plants_of.select(SYSTEM, "MATNR", F.inline("plants"))


def plants(t001w: DataFrame) -> DataFrame:
    """Plant lookup: valuation area and name per plant row, as stored."""
    return t001w.select(SYSTEM, "MANDT", "WERKS", "BWKEY", "NAME1")


def valuation_areas(t001k: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Complete valuation-area rows (client, area and company code all set), each once."""
    rows = t001k.where(all_present("MANDT", "BWKEY", "BUKRS")).select(
        SYSTEM, "MANDT", "BWKEY", "BUKRS"
    )
    return rows.distinct() if deduplicate else rows


def company_codes(t001: DataFrame) -> DataFrame:
    """Company code to currency lookup."""
    return t001.select(SYSTEM, "MANDT", "BUKRS", "WAERS")


def integrate_materials(
    material_plant_rows: DataFrame,
    materials: DataFrame,
    plant_rows: DataFrame,
    valuation_rows: DataFrame,
    area_rows: DataFrame,
    company_rows: DataFrame,
) -> DataFrame:
    """Left-join chain from material plants to material, plant, valuation,
    area and company data.

    Null keys never match and repeated matches multiply rows.  The client
    (MANDT) comes from the material master, so a material missing from it
    keeps its row with null client and misses every later lookup.
    """
    with_plants = material_plant_rows.join(materials, [SYSTEM, "MATNR"], "left").join(
        plant_rows, [SYSTEM, "MANDT", "WERKS"], "left"
    )
    # Valuations are unique per (system, material, area), the partitioning
    # they already have from choosing the winner.  Joining on those keys and
    # checking the client afterwards gives the same rows as a join that also
    # keys on the client, without shuffling the valuations a second time.
    valued = with_plants.join(
        valuation_rows.withColumnRenamed("MANDT", "__valuation_client"),
        [SYSTEM, "MATNR", "BWKEY"],
        "left",
    )
    same_client = F.col("__valuation_client") == F.col("MANDT")
    valued = valued.withColumns(
        {c: F.when(same_client, F.col(c)) for c in ("VPRSV", "VERPR", "STPRS", "PEINH", "BKLAS")}
    )
    joined = valued.join(area_rows, [SYSTEM, "MANDT", "BWKEY"], "left").join(
        company_rows, [SYSTEM, "MANDT", "BUKRS"], "left"
    )
    return joined.select(*names(MATERIAL_INTEGRATION_SCHEMA))


def finish_local_material(integrated: DataFrame) -> DataFrame:
    """Derive labels and keys, count each (system, material, plant) group and
    keep one row per group.

    ``no_of_duplicates`` is the group's row count with non-null material
    before the survivor is chosen (0 for a null material); the survivor is
    the smallest row in output column order, nulls last.  Both windows share
    one partitioning, so this step shuffles once.
    """
    derived = integrated.withColumns(
        {
            "mtl_plant_emd": plant_label("WERKS", "NAME1"),
            "global_mtl_id": global_material_id("MATNR", "global_material_number"),
            "primary_key_intra": intra_key("MATNR", "WERKS"),
            "primary_key_inter": inter_key(SYSTEM, "MATNR", "WERKS"),
        }
    )
    keys = [SYSTEM, "MATNR", "WERKS"]
    counted = derived.withColumn(
        "no_of_duplicates", F.count("MATNR").over(Window.partitionBy(*keys))
    )
    order_cols = [c for c in names(LOCAL_MATERIAL_SCHEMA) if c not in keys]
    survivors = first_per_key(counted, keys, ascending_nulls_last(order_cols))
    return survivors.select(*names(LOCAL_MATERIAL_SCHEMA))


def build_material_integration(
    tables: dict[str, DataFrame],
    global_number_col: str = "ZZMDGM",
    deduplicate_plants: bool = True,
    deduplicate_areas: bool = True,
    active_valuations_only: bool = False,
    blank_is_active: bool = True,
) -> DataFrame:
    """The joined material rows before keys and survivors, from raw extracts.

    The switches select the variants of the steps: keep repeated plant rows
    or valuation-area rows, let only active valuations compete, and whether
    a blank deletion flag counts as active in the material master.
    """
    return integrate_materials(
        material_plants(tables["marc"], deduplicate=deduplicate_plants),
        active_materials(tables["mara"], global_number_col=global_number_col, blank_is_active=blank_is_active),
        plants(tables["t001w"]),
        valuations(tables["mbew"], active_only=active_valuations_only),
        valuation_areas(tables["t001k"], deduplicate=deduplicate_areas),
        company_codes(tables["t001"]),
    )


def build_local_material(tables: dict[str, DataFrame], **options) -> DataFrame:
    """The local material product from the six raw extracts (all systems, kept apart).

    ``options`` are those of ``build_material_integration``.
    """
    return finish_local_material(build_material_integration(tables, **options))


#: Weights of one material may differ by this many kilograms.
WEIGHT_TOLERANCE = 0.001


def global_material_master(mara: DataFrame) -> DataFrame:
    """One record per global material number over all systems, and where its rows disagree.

    Each attribute comes from the first system, by name, that has a value for it.
    ``conflicts`` names the attributes with different values, within a system or
    between systems.  Units of measure ignore case, and weights are in kilograms.
    """
    live = mara.where(has_live_old_number("BISMT") & not_deleted("LVORM", blank_is_active=True) & F.col("ZZMDGM").isNotNull())
    weight = F.when(F.col("GEWEI") == "KG", F.col("NTGEW")).when(F.col("GEWEI") == "G", F.col("NTGEW") / 1000)
    rows = live.select(
        F.col("ZZMDGM").alias("global_material_number"),
        SYSTEM,
        "MTART",
        "MATKL",
        F.upper("MEINS").alias("MEINS"),
        F.when(~F.isnan(weight), weight).alias("net_weight_kg"),
    )
    attributes = ("MTART", "MATKL", "MEINS", "net_weight_kg")
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct(SYSTEM, c))).alias(f"first_{c}") for c in attributes]
    spread = [f(c).alias(f"{name}_{c}") for c in attributes for f, name in ((F.min, "low"), (F.max, "high"))]
    merged = rows.groupBy("global_material_number").agg(F.count_distinct(SYSTEM).alias("n_systems"), *first, *spread)
    # Rounded, as 0.501 - 0.5 is a little more than 0.001 in binary.
    apart = F.round(F.col("high_net_weight_kg") - F.col("low_net_weight_kg"), 9) > WEIGHT_TOLERANCE
    differs = {c: F.col(f"low_{c}") != F.col(f"high_{c}") for c in attributes} | {"net_weight_kg": apart}
    return merged.select(
        "global_material_number",
        "n_systems",
        *(F.col(f"first_{c}.{c}").alias(c) for c in attributes),
        F.concat_ws(",", *(F.when(differs[c], F.lit(c)) for c in attributes)).alias("conflicts"),
    )
