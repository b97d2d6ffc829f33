"""Derived identifiers of the products.

Keys join their non-null parts with ``-``; null parts are skipped and hyphens
inside parts are not escaped, so different tuples can render to one key.  The
products keep that format because consumers match on it; the quality reports
(key uniqueness, inter-key collisions) make such collisions visible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def intra_key(*parts: str | Column) -> Column:
    """Row identity within one source system."""
    return F.concat_ws(KEY_SEPARATOR, *[_col(p) for p in parts])


def inter_key(system: str | Column, *parts: str | Column) -> Column:
    """Row identity across source systems: the system code first."""
    return F.concat_ws(KEY_SEPARATOR, _col(system), *[_col(p) for p in parts])


def plant_label(plant: str | Column, name: str | Column) -> Column:
    """``<plant>-<name>``, or the plant code alone when the name is null."""
    return F.concat_ws(KEY_SEPARATOR, _col(plant), _col(name))


def global_material_id(local: str | Column, global_number: str | Column) -> Column:
    """The local material number, falling back to the global number."""
    return F.coalesce(_col(local), _col(global_number))
