"""Driver pace: rankings, traces and lap-time distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapline.operators.keys import ORDER, SERIES
from lapline.operators.laps import series_laps
from lapline.operators.races import lap_cautions

DEFAULT_K = 4
DEFAULT_SKIP_LAPS = 3


def series_pace(clean: DataFrame) -> DataFrame:
    """Per series: plain mean lap time (pit and caution laps included) and lap count."""
    return series_laps(clean).groupBy(*SERIES).agg(
        F.avg("lap_time_s").alias("mean_lap_s"),
        F.count(F.lit(1)).alias("n_laps"),
    )


def pace_rank(pace: DataFrame) -> DataFrame:
    """Rank the series of each race by mean lap time, ties by driver code."""
    w = Window.partitionBy("race_id").orderBy("mean_lap_s", "driver_code")
    return pace.withColumn("rank", F.row_number().over(w))


def fastest_drivers(clean: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` series with the lowest mean lap time in every race.

    The mean is a partial aggregation; the ranking window sees one row per
    series and, with the rank filter, plans as a window group limit.
    """
    return (
        pace_rank(series_pace(clean))
        .filter(F.col("rank") <= k)
        .select("race_id", "rank", "driver_code", "mean_lap_s", "n_laps")
    )


def fastest_driver_traces(clean: DataFrame, fastest: DataFrame) -> DataFrame:
    """All clean laps of the ranked series, with their rank, sorted by race, rank and series order."""
    top = fastest.select(*SERIES, "rank")
    return (
        series_laps(clean)
        .join(top, SERIES, "inner")
        .orderBy("race_id", "rank", *ORDER)
        .select("race_id", "rank", "driver_code", "lap", "position", "lap_time_s", "is_pit")
    )


def race_lap_range(laps: DataFrame, lap: str = "lap") -> DataFrame:
    """First and last recorded lap number of each race (a partial aggregation)."""
    return laps.groupBy("race_id").agg(F.min(lap).alias("min_lap"), F.max(lap).alias("max_lap"))


def driver_trace(clean: DataFrame, fcyphases: DataFrame, lap_range: DataFrame | None = None) -> DataFrame:
    """Each series lap with its pit marker and the caution types covering that lap.

    Phases become ``(race_id, lap) -> cautions`` first, so the lap rows meet
    them in a left equi-join and keep their own count. ``lap_range`` bounds
    the expansion of phase ranges; any range covering the clean laps will do,
    such as ``race_lap_range(laps, "lapno")`` over the raw table, which reads
    two columns. By default it is taken from ``clean``.
    """
    laps = series_laps(clean)
    cautions = lap_cautions(fcyphases, race_lap_range(clean) if lap_range is None else lap_range)
    return (
        laps.join(cautions, ["race_id", "lap"], "left")
        .select(
            "race_id", "driver_code", "lap", "position", "lap_time_s", "is_pit",
            F.coalesce("cautions", F.array().cast("array<string>")).alias("cautions"),
        )
    )


def lap_time_distribution(clean: DataFrame, skip_laps: int = DEFAULT_SKIP_LAPS) -> DataFrame:
    """Box-plot statistics per series over laps after the first ``skip_laps``.

    Quartiles interpolate linearly. Each whisker is the furthest value within
    1.5 IQR of the box, clamped to the box; values beyond are outliers. The
    quartiles and whiskers are window aggregates over the series, so only the
    outliers (never the whole series) are collected into a list.
    """
    values = series_laps(clean).filter(F.col("lap") > skip_laps)
    w = Window.partitionBy(*SERIES)
    q = F.percentile(F.col("lap_time_s"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    boxed = (
        values.withColumn("_q", q.over(w))
        .withColumn("_iqr", F.col("_q")[2] - F.col("_q")[0])
        .withColumn("_lo", F.min(F.when(F.col("lap_time_s") >= F.col("_q")[0] - 1.5 * F.col("_iqr"),
                                       F.col("lap_time_s"))).over(w))
        .withColumn("_hi", F.max(F.when(F.col("lap_time_s") <= F.col("_q")[2] + 1.5 * F.col("_iqr"),
                                       F.col("lap_time_s"))).over(w))
        .withColumn("_wl", F.when(F.col("_lo") <= F.col("_q")[0], F.col("_lo")).otherwise(F.col("_q")[0]))
        .withColumn("_wh", F.when(F.col("_hi") >= F.col("_q")[2], F.col("_hi")).otherwise(F.col("_q")[2]))
    )
    outlier = (F.col("lap_time_s") < F.col("_wl")) | (F.col("lap_time_s") > F.col("_wh"))
    return boxed.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.col("_q")[0]).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(F.col("_q")[2]).alias("q3"),
        F.first("_wl").alias("whisker_low"),
        F.first("_wh").alias("whisker_high"),
        F.sort_array(F.collect_list(F.when(outlier, F.col("lap_time_s")))).alias("outliers"),
    )


def lap_time_quartiles_approx(clean: DataFrame, skip_laps: int = DEFAULT_SKIP_LAPS,
                              accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per series; each is an actual lap time within rank error ``n / accuracy``."""
    values = series_laps(clean).filter(F.col("lap") > skip_laps)
    q = F.percentile_approx("lap_time_s", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *SERIES, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def race_median_lap_approx(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median clean lap time per race (all clean laps, NULL codes included).

    The sketch merges map-side, so a race holding a large share of the laps is
    summarised before the shuffle.
    """
    return clean.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("lap_time_s", 0.5, accuracy).alias("median")
    )


def grid_vs_pace(clean: DataFrame, starterfields: DataFrame) -> DataFrame:
    """Each series' pace rank in its race against its grid and finishing position.

    Grid and result are taken only when the series has exactly one driver id
    and that car has a starter row.
    """
    per_series = series_laps(clean).groupBy(*SERIES).agg(
        F.avg("lap_time_s").alias("mean_lap_s"),
        F.count_distinct("driver_id").alias("_n_ids"),
        F.min("driver_id").alias("driver_id"),
    )
    ranked = pace_rank(per_series).withColumnRenamed("rank", "pace_rank")
    starters = starterfields.select("race_id", "driver_id", "gridposition", "resultposition")
    joined = ranked.join(starters, ["race_id", "driver_id"], "left")
    single = F.col("_n_ids") == 1
    return joined.select(
        "race_id", "driver_code", "mean_lap_s", "pace_rank",
        F.when(single, F.col("gridposition")).alias("gridposition"),
        F.when(single, F.col("resultposition")).alias("resultposition"),
    )


def team_race_pace(clean: DataFrame, starterfields: DataFrame) -> DataFrame:
    """Mean clean lap time per team and race; cars without a starter row form the NULL team."""
    teams = starterfields.select("race_id", "driver_id", "team")
    cars = clean.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("laps"), F.sum("lap_time_s").alias("total_s"))
    return (
        cars.join(teams, ["race_id", "driver_id"], "left")
        .groupBy("race_id", "team")
        .agg(
            F.count_distinct("driver_id").alias("n_drivers"),
            F.sum("laps").alias("n_laps"),
            (F.sum("total_s") / F.sum("laps")).alias("mean_lap_s"),
        )
    )


def compound_lap_share(clean: DataFrame) -> DataFrame:
    """Clean laps per season and compound, and the compound's share of the season."""
    per = clean.groupBy("season", "compound").agg(F.count(F.lit(1)).alias("n_laps"))
    season_total = F.sum("n_laps").over(Window.partitionBy("season"))
    return per.withColumn("share", F.col("n_laps") / season_total)


def caution_lap_share(trace: DataFrame) -> DataFrame:
    """Per series: clean laps run under SC, VSC or any caution, from ``driver_trace``."""
    return trace.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.count_if(F.array_contains("cautions", "SC")).alias("n_sc"),
        F.count_if(F.array_contains("cautions", "VSC")).alias("n_vsc"),
        F.count_if(F.size("cautions") > 0).alias("n_any"),
    ).withColumn("share_any", F.col("n_any") / F.col("n_laps"))


__all__ = [
    "DEFAULT_K", "DEFAULT_SKIP_LAPS", "caution_lap_share", "compound_lap_share", "driver_trace",
    "fastest_driver_traces", "fastest_drivers", "grid_vs_pace", "lap_time_distribution",
    "lap_time_quartiles_approx", "pace_rank", "race_lap_range", "race_median_lap_approx", "series_pace",
    "team_race_pace",
]
