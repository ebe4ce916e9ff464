"""Declared schemas of the stored timing tables.

Lap, race and tyre-age values arrive as text from the timing feed, so
``laptime``, ``racetime`` and ``tireage`` stay ``STRING`` here and are parsed
by the cleaning operator.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType

_TYPES: dict[str, DataType] = {"BIGINT": LongType(), "DOUBLE": DoubleType(), "STRING": StringType()}


def _schema(ddl: str) -> StructType:
    """``name TYPE, ...`` to a nullable StructType, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name.strip("`"), _TYPES[kind], True))
    return StructType(fields)

LAPS = _schema(
    "race_id BIGINT, lapno BIGINT, position BIGINT, driver_id BIGINT, "
    "laptime STRING, racetime STRING, gap DOUBLE, `interval` DOUBLE, compound STRING, "
    "tireage STRING, pitintime STRING, pitstopduration DOUBLE, nextcompound STRING, "
    "startlapprog_vsc DOUBLE, endlapprog_vsc DOUBLE, age_vsc DOUBLE, "
    "startlapprog_sc DOUBLE, endlapprog_sc DOUBLE, age_sc DOUBLE"
)

RACES = _schema(
    "id BIGINT, date STRING, season BIGINT, location STRING, availablecompounds STRING, "
    "comment STRING, nolaps BIGINT, nolapsplanned BIGINT, tracklength DOUBLE"
)

DRIVERS = _schema("id BIGINT, carno BIGINT, initials STRING, name STRING")

STARTERFIELDS = _schema(
    "race_id BIGINT, driver_id BIGINT, team STRING, teamcolor STRING, enginemanufacturer STRING, "
    "gridposition BIGINT, status STRING, resultposition BIGINT, completedlaps BIGINT, speedtrap DOUBLE"
)

FCYPHASES = _schema(
    "id BIGINT, race_id BIGINT, startracetime DOUBLE, endracetime DOUBLE, startraceprog DOUBLE, "
    "endraceprog DOUBLE, startlap BIGINT, endlap BIGINT, type STRING"
)

QUALIFYINGS = _schema(
    "race_id BIGINT, position BIGINT, driver_id BIGINT, q1laptime DOUBLE, q2laptime DOUBLE, "
    "q3laptime DOUBLE, speedtrap DOUBLE"
)

RETIREMENTS = _schema("season BIGINT, driver_id BIGINT, accidents BIGINT, failures BIGINT")

TABLES: dict[str, StructType] = {
    "laps": LAPS,
    "races": RACES,
    "drivers": DRIVERS,
    "starterfields": STARTERFIELDS,
    "fcyphases": FCYPHASES,
    "qualifyings": QUALIFYINGS,
    "retirements": RETIREMENTS,
}
