"""A small hand-worked race: 21 laps of four drivers, with expected values worked out by hand.

All rows are made up for the test. Drivers AAA..DDD have ids 1..4 and
their running position equals the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapline.sources.schemas import DRIVERS, FCYPHASES, LAPS, RACES, STARTERFIELDS

# (driver id, lap, laptime text, compound, tireage text, pitstopduration)
LAP_ROWS = [
    (1, 1, "90", "A3", "1", None), (1, 2, "90.5", "A3", "2", None), (1, 3, "99", "A3", "3", None),
    (1, 4, "91", "A3", "4", None), (1, 5, "112", "A3", "5", 21.5), (1, 6, "92", "A2", "1", None),
    (1, 7, "0", "A2", "2", None), (1, 8, "92.25", "A2", "3", None), (1, 9, "92.5", "A2", "4", None),
    (2, 1, "91", "A3", "3", None), (2, 2, "91", "A3", None, None), (2, 3, "92", "A3", "5", None),
    (2, 4, "93", None, "6", None), (2, 5, "115", "A3", "7", 23.0), (2, 6, "94", "A2", "1", 20.0),
    (3, 1, "120", "A4", "1", None), (3, 2, "110", "A4", "2", 20.0), (3, 3, "95", "A3", "1", None),
    (4, 1, "90", "A3", "1", None), (4, 2, "90", "A3", "2", None), (4, 3, "93", "A3", "3", None),
]

CODES = {1: "AAA", 2: "BBB", 3: "CCC", 4: "DDD"}


def _lap(driver_id, lap, laptime, compound, tireage, stop, race_id=1):
    row = dict.fromkeys(LAPS.fieldNames())
    row.update(race_id=race_id, lapno=lap, position=driver_id, driver_id=driver_id, laptime=laptime,
               compound=compound, tireage=tireage, pitstopduration=stop)
    return tuple(row[f] for f in LAPS.fieldNames())


def laps(spark: SparkSession, rows=LAP_ROWS, race_id: int = 1) -> DataFrame:
    return spark.createDataFrame([_lap(*r, race_id=race_id) for r in rows], LAPS)


def drivers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, i, c, f"Driver {c}") for i, c in CODES.items()], DRIVERS)


def races(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "2018-03-25", 2018, "North Park", "A2,A3,A4", None, 9, 9, 5.0),
        (2, "2018-11-25", 2018, "SeaMarina", "A2,A3,A4", None, 50, 50, 5.0),
        (3, "2019-12-01", 2019, "SeaMarina", "A2,A3,A4", None, 50, 50, 5.0),
    ]
    return spark.createDataFrame(rows, RACES)


def fcyphases(spark: SparkSession) -> DataFrame:
    rows = [(1, 1, None, None, None, None, 3, 5, "SC"), (2, 1, None, None, None, None, 5, 5, "VSC"),
            (3, 2, None, None, None, None, 10, 12, "VSC")]
    return spark.createDataFrame(rows, FCYPHASES)


def starterfields(spark: SparkSession) -> DataFrame:
    rows = [(1, i, f"Team {i}", "#112233", "Maker", i, "Finished", i, 9, None) for i in (1, 2, 3)]
    return spark.createDataFrame(rows, STARTERFIELDS)
