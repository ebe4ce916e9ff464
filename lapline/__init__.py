"""lapline: lap-timing analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, usable with
``DataFrame.transform``. Operators handle every race and driver in one job:
per-driver series are windows partitioned by ``(race_id, driver_code)``,
per-stint work is partitioned by ``(race_id, driver_code, stint_no)``, and
both share one hash exchange.
"""

from lapline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
