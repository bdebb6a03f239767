"""Validation and conflict resolution rules for road layer edits."""

from mapseam.functions import geometry as geo
from mapseam.functions.text import sql_string_list
from mapseam.model import GROUND_LEVEL, LINE_KINDS, ROAD_LEVEL, SRID

# Sort order for last-write-wins resolution of edits to the same road.
EDIT_ORDER_COLUMNS = ("edited_at", "edit_id")

_IS_UPSERT = "edit_kind IN ('insert', 'update')"
_IS_LINE = f"geometria.kind IN ({sql_string_list(LINE_KINDS)})"

# The first validation failure, or null for a valid edit. Deletes do not require a geometry.
REJECTION_REASON = f"""CASE WHEN identificador IS NULL THEN 'no_id'
    WHEN edited_at IS NULL THEN 'no_time'
    WHEN edit_kind = 'delete' THEN NULL
    WHEN ({_IS_UPSERT}) IS NOT true THEN 'bad_edit_kind'
    WHEN NOT {geo.has_vertices("geometria")} THEN 'no_geometry'
    WHEN ({_IS_LINE}) IS NOT true THEN 'not_a_line'
    WHEN NOT geometria.srid <=> {SRID} THEN 'wrong_srid' END"""

IS_VALID = f"({REJECTION_REASON}) IS NULL"

# Upserts of ground-level lines, which must be consistent with the contours regardless of road id.
IS_GROUND_LINE_UPSERT = f"{_IS_UPSERT} AND {ROAD_LEVEL} = '{GROUND_LEVEL}' AND {_IS_LINE} AND geometria.srid = {SRID}"
