"""Rules of the local material product, on hand-made rows."""

from __future__ import annotations

from erpmeld.functions.keys import global_material_id
from erpmeld.plans import materials
from tests.builders import extract, tables

A = "ERP_A"


def _mara(matnr, bismt=None, lvorm=None, **extra):
    return {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "MATNR": matnr, "BISMT": bismt, "LVORM": lvorm,
            "MEINS": "EA", "ZZMDGM": f"G{matnr}", **extra}


def test_old_number_markers_are_exact(spark):
    rows = [_mara(f"M{i}", bismt=b) for i, b in enumerate(
        [None, "archive", "OLD1", " ARCHIVE", "ARCHIVE", "DUPLICATE", "RENUMBERED"])]
    kept = {r.MATNR for r in materials.active_materials(extract(spark, "mara", rows)).collect()}
    assert kept == {"M0", "M1", "M2", "M3"}


def test_deletion_flag_blank_tolerance(spark):
    rows = [_mara(f"M{i}", lvorm=f) for i, f in enumerate([None, "", " ", "\t", "X"])]
    mara = extract(spark, "mara", rows)
    lenient = {r.MATNR for r in materials.active_materials(mara).collect()}
    assert lenient == {"M0", "M1", "M2"}
    from erpmeld.plans.orders import order_materials

    strict = {r.MATNR for r in order_materials(mara).collect()}
    assert strict == {"M0"}
    marc = extract(spark, "marc", [{"SOURCE_SYSTEM_ERP": A, "MATNR": f"M{i}", "WERKS": "W1", "LVORM": f}
                                   for i, f in enumerate([None, "", " ", "\t", "X"])])
    assert {r.MATNR for r in materials.material_plants(marc).collect()} == {"M0"}


def _mbew(laepr, lvorm=None, bwtar=None, stprs=1.0):
    return {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "MATNR": "M1", "BWKEY": "V1", "LAEPR": laepr,
            "LVORM": lvorm, "BWTAR": bwtar, "STPRS": stprs}


def test_valuation_winner_default_and_active(spark):
    mbew = extract(spark, "mbew", [_mbew(9.0, lvorm="X", stprs=9.0), _mbew(7.0, bwtar="SPLIT", stprs=7.0),
                                   _mbew(5.0, stprs=5.0), _mbew(None, stprs=0.0)])
    assert [r.STPRS for r in materials.valuations(mbew).collect()] == [9.0]
    assert [r.STPRS for r in materials.valuations(mbew, active_only=True).collect()] == [5.0]


def test_valuation_ranks_numbers_not_text(spark):
    mbew = extract(spark, "mbew", [_mbew(9.0, stprs=9.0), _mbew(10.0, stprs=10.0)])
    assert [r.STPRS for r in materials.valuations(mbew).collect()] == [10.0]


def test_valuation_ties_resolve_the_same_in_any_order(spark):
    rows = [_mbew(5.0, stprs=2.0), _mbew(5.0, stprs=1.0), _mbew(5.0, stprs=None)]
    first = materials.valuations(extract(spark, "mbew", rows)).collect()
    second = materials.valuations(extract(spark, "mbew", rows[::-1]).repartition(3)).collect()
    assert first == second and first[0].STPRS == 1.0


def _material_world(spark, **extra_rows):
    base = dict(
        mara=[_mara("M1"), _mara("MX", bismt="ARCHIVE")],
        marc=[{"SOURCE_SYSTEM_ERP": A, "MATNR": "M1", "WERKS": "W1"},
              {"SOURCE_SYSTEM_ERP": A, "MATNR": "MX", "WERKS": "W1"},
              {"SOURCE_SYSTEM_ERP": A, "MATNR": None, "WERKS": "W1"}],
        t001w=[{"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "WERKS": "W1", "BWKEY": "V1", "NAME1": "Plant one"}],
        mbew=[{"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "MATNR": "M1", "BWKEY": "V1", "LAEPR": 1.0,
               "VPRSV": "S", "STPRS": 3.0, "PEINH": 1.0}],
        t001k=[{"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "BWKEY": "V1", "BUKRS": b} for b in ["C1", "C1", "C2", None]],
        t001=[{"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "BUKRS": "C1", "WAERS": "EUR"},
              {"SOURCE_SYSTEM_ERP": A, "MANDT": "100", "BUKRS": "C2", "WAERS": "USD"}],
    )
    base.update(extra_rows)
    return tables(spark, **base)


def test_multi_company_area_keeps_smallest_company_and_counts_fanout(spark):
    t = _material_world(spark)
    areas = materials.valuation_areas(t["t001k"]).collect()
    assert sorted(r.BUKRS for r in areas) == ["C1", "C2"]
    rows = {r.MATNR: r for r in materials.build_local_material(t).collect()}
    assert rows["M1"].BUKRS == "C1" and rows["M1"].WAERS == "EUR"
    assert rows["M1"].no_of_duplicates == 2
    assert rows["M1"].mtl_plant_emd == "W1-Plant one"


def test_filtered_material_keeps_its_row_with_empty_lookups(spark):
    rows = {r.MATNR: r for r in materials.build_local_material(_material_world(spark)).collect()}
    archived = rows["MX"]
    assert archived.MANDT is None and archived.NAME1 is None and archived.STPRS is None
    assert archived.mtl_plant_emd == "W1"
    assert archived.no_of_duplicates == 1


def test_null_material_keeps_plant_key_and_zero_group_size(spark):
    rows = {r.MATNR: r for r in materials.build_local_material(_material_world(spark)).collect()}
    orphan = rows[None]
    assert orphan.primary_key_intra == "W1"
    assert orphan.primary_key_inter == "ERP_A-W1"
    assert orphan.no_of_duplicates == 0


def test_global_id_prefers_local_number(spark):
    df = spark.createDataFrame([("A", "G"), (None, "G")], "l string, g string")
    assert [r.x for r in df.select(global_material_id("l", "g").alias("x")).collect()] == ["A", "G"]


def test_systems_never_match_each_other(spark):
    t = _material_world(spark)
    other = extract(spark, "mara", [{**_mara("M1"), "SOURCE_SYSTEM_ERP": "ERP_B", "MEINS": "KG"}])
    t["mara"] = t["mara"].unionByName(other)
    rows = [r for r in materials.build_local_material(t).collect() if r.MATNR == "M1"]
    assert len(rows) == 1 and rows[0].MEINS == "EA"


def test_result_does_not_depend_on_input_order(spark, sf001):
    from erpmeld.columns import MATERIAL_TABLES
    from erpmeld.sources.extracts import load_extracts

    t = load_extracts(spark, sf001, MATERIAL_TABLES)
    shuffled = {k: v.repartition(7) for k, v in t.items()}
    a = materials.build_local_material(t)
    b = materials.build_local_material(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
