"""Cars set against each other: undercuts, places after a stop, passes, and team mates.

Rivals are found by windows over one lap or one team and by equality joins, so
no two cars are paired that do not belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapline.functions import parse_decimal, positive
from lapline.operators.laps import lap_tasks
from lapline.operators.ratings import race_paces
from lapline.operators.stints import DEFAULT_PIT_LOSS_S

CAR = ["race_id", "driver_id"]


def undercut_duels(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each stop of a car that was followed by one of the car directly ahead, and which was in front afterwards.

    The follower stops on lap s; the leader held the next better place on the
    lap before, and stops first on a later lap t. Cars that share a place all
    count. The follower must not stop again up to lap t + 1, on which both
    cars' places are compared.

    ``tasks`` share the laps in each step, by default as many as
    :func:`lap_tasks` finds. The laps are dealt out before they are grouped,
    so a task's memory depends on its share and not on the size of the table.
    """
    tasks = lap_tasks(clean) if tasks is None else tasks
    place, stops = F.min("position").alias("place"), F.max("is_pit").alias("stops")
    rows = clean.select(*CAR, "lap", "position", "is_pit").repartition(tasks, *CAR).groupBy(*CAR, "lap").agg(place, stops)
    # From the last lap to the first, so that what a car does later comes before.
    car = Window.partitionBy(*CAR).orderBy(F.desc("lap"))
    rows = rows.withColumn("next", F.lag(F.struct("lap", "place", "stops")).over(car))
    rows = rows.withColumn("next", F.when(F.col("next.lap") == F.col("lap") + 1, F.col("next")))
    stop = F.when(F.col("stops"), F.struct("lap", F.col("next").isNotNull().alias("goes_on"), F.col("next.place").alias("place")))
    rows = rows.withColumn("stop", F.last(stop, ignorenulls=True).over(car.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("again", F.lag("stop.lap").over(car)).filter("place is not null")
    rows = rows.select(*CAR, "lap", "place", "stop", F.col("next.stops").alias("follows"), "again").repartition(tasks, "race_id", "lap")
    field = Window.partitionBy("race_id", "lap")
    leader = F.when(F.col("stop.goes_on") & (F.col("stop.lap") > F.col("lap") + 1), F.struct("driver_id", "stop"))
    ahead = F.collect_list(leader).over(field.orderBy("rank").rangeBetween(-1, -1))
    pairs = rows.withColumn("rank", F.dense_rank().over(field.orderBy("place"))).withColumn("ahead", ahead).filter("follows").select(
        "race_id", F.col("driver_id").alias("follower_id"), (F.col("lap") + 1).alias("follower_stop"), "again", F.explode("ahead").alias("leader"),
    ).filter("again is null or again > leader.stop.lap + 1").withColumn("lap", F.col("leader.stop.lap") + 1)
    at = ["race_id", "follower_id", "lap"]
    places = clean.select("race_id", F.col("driver_id").alias("follower_id"), "lap", "position").repartition(tasks, *at).groupBy(*at).agg(place)
    return pairs.repartition(tasks, *at).join(places, at).select(
        "race_id", "follower_id", F.col("leader.driver_id").alias("leader_id"), "follower_stop", F.col("leader.stop.lap").alias("leader_stop"),
        (F.col("place") < F.col("leader.stop.place")).alias("follower_ahead"),
    )


def pit_rejoin_places(laps: DataFrame, loss_s: float = DEFAULT_PIT_LOSS_S) -> DataFrame:
    """For each car on each lap: its place on the race clock, the place after a stop costing ``loss_s``, and the gap ahead.

    Clocks are whole milliseconds. Laps on which the car stops, or has no race time, are left out.
    """
    clocks = laps.groupBy(*CAR, F.col("lapno").alias("lap")).agg(
        F.round(F.min(parse_decimal("racetime")) * 1000).cast("long").alias("clock"), F.max(positive("pitstopduration")).alias("stops"),
    ).filter("clock is not null")
    loss = round(loss_s * 1000)
    lap = Window.partitionBy("race_id", "lap").orderBy("clock")
    ahead, within = lap.rangeBetween(Window.unboundedPreceding, -1), lap.rangeBetween(Window.unboundedPreceding, loss - 1)
    seen = clocks.select(
        "*", F.count(F.lit(1)).over(ahead).alias("n_ahead"), F.max("clock").over(ahead).alias("last_ahead"),
        F.count(F.lit(1)).over(lap.rangeBetween(0, 0)).alias("n_equal"), F.count(F.lit(1)).over(within).alias("n_within"), F.max("clock").over(within).alias("last_within"),
    )
    # The window holds the car itself, whose clock counts only if another car shares it.
    rival = F.when((F.col("last_within") > F.col("clock")) | (F.col("n_equal") > 1), F.col("last_within")).otherwise(F.col("last_ahead"))
    return seen.filter("not stops").select(
        *CAR, "lap", (F.col("n_ahead") + 1).alias("place"), F.col("n_within").alias("rejoin_place"), ((F.col("clock") + loss - rival) / 1000).alias("gap_ahead_s"),
    )


def teammate_duels(clean: DataFrame, races: DataFrame, starterfields: DataFrame, qualifyings: DataFrame) -> DataFrame:
    """Per season and driver: how often they beat, or lost to, team mates in qualifying, race pace and result.

    Within a team, a driver loses to those with a lower value and beats those
    with a higher one. Ranks from both ends count them, so large teams need no
    pairs. Equal or missing values decide nothing.
    """
    quali = qualifyings.groupBy(*CAR).agg(F.min("position").alias("quali"))
    seasons = races.filter("season is not null").select(F.col("id").alias("race_id"), "season")
    cars = starterfields.filter("team is not null").select(*CAR, "team", F.col("resultposition").alias("result")).join(seasons, "race_id")
    cars = cars.join(quali, CAR, "left").join(race_paces(clean).withColumnRenamed("pace_s", "pace"), CAR, "left")
    team = Window.partitionBy("race_id", "team")
    counts = [(F.count(F.lit(1)).over(team) - 1).alias("n_duels")]
    for value in ("quali", "pace", "result"):
        for name, order in (("won", F.desc_nulls_last(value)), ("lost", F.asc_nulls_last(value))):
            counts.append(F.when(F.col(value).isNull(), 0).otherwise(F.rank().over(team.orderBy(order)) - 1).alias(f"{value}_{name}"))
    names = ["n_duels", *(f"{value}_{end}" for value in ("quali", "pace", "result") for end in ("won", "lost"))]
    duels = cars.select("season", "driver_id", *counts).filter("n_duels > 0")
    return duels.groupBy("season", "driver_id").agg(*(F.sum(n).cast("long").alias(n) for n in names))


def track_passes(laps: DataFrame) -> DataFrame:
    """Places that each car won and lost from one lap to the next, by passing on track and through pit stops.

    Two cars swap on a lap if one was behind on the lap before and is ahead
    now; it is a pit swap if either stops on that lap. The swaps are counted
    without pairing cars: ranks of two cars first differ in one binary digit,
    so for each digit the cars that agree in all higher ones form a group, and
    a running count in the order of the lap before gives those that a car with
    a 0 came past, and those that came past a car with a 1.

    Where all cars up to a place on the lap before are still ahead of all
    others, none swapped across it. Such places cut the field into blocks, and
    ranks count within a block, so a car that kept its place has one digit.
    Every group lies within a lap, so one exchange by lap serves them all.
    """
    car = Window.partitionBy(*CAR).orderBy("lap")
    rows = laps.select(*CAR, F.col("lapno").alias("lap"), "position", positive("pitstopduration").alias("stops")).repartition(*CAR)
    rows = rows.groupBy(*CAR, "lap").agg(F.min("position").alias("place"), F.max("stops").alias("stops"))
    last = F.lag(F.struct("lap", "place")).over(car)
    moves = rows.withColumn("last", last).withColumn("before", F.when(F.col("last.lap") == F.col("lap") - 1, F.col("last.place")))
    moves = moves.select(*CAR, "lap", "place", "before", "stops").repartition("race_id", "lap")
    known = F.col("before").isNotNull()
    field = Window.partitionBy("race_id", "lap", known)
    up_to = field.orderBy("before").rangeBetween(Window.unboundedPreceding, 0)
    further_ahead = field.orderBy("before").rangeBetween(Window.unboundedPreceding, -1)
    further_behind = field.orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -1)
    cut = F.max("place").over(up_to) <= F.min("place").over(further_behind)
    moves = moves.withColumn("cut", F.when(cut, F.col("before")))
    moves = moves.withColumn("block", F.max("cut").over(further_ahead))
    block = Window.partitionBy("race_id", "lap", known, "block")
    moves = moves.withColumn("rank", F.when(known, F.dense_rank().over(block.orderBy("place")) - 1))
    digits = F.length(F.bin(F.max("rank").over(block)))
    moves = moves.withColumn("digits", F.when(known, F.sequence(F.lit(0), digits - 1)))
    split = moves.select(*CAR, "lap", "before", "stops", "block", "rank", F.explode_outer("digits").alias("digit")).select(
        "*", F.expr("shiftright(rank, digit + 1)").alias("higher"), F.expr("shiftright(rank, digit) & 1").alias("behind"),
    )
    group = Window.partitionBy("race_id", "lap", "block", "digit", "higher").orderBy("before")
    behind, ahead = F.col("behind"), 1 - F.col("behind")
    on_track = (~F.col("stops")).cast("int")

    def swaps(weight: Column) -> Column:
        """Sum of a weight over the cars that swapped places with this one."""
        passed = F.sum(behind * weight).over(group.rangeBetween(Window.unboundedPreceding, -1))
        everyone = F.sum(ahead * weight).over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        not_behind = F.sum(ahead * weight).over(group.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return F.coalesce(F.when(behind == 0, passed).otherwise(everyone - not_behind), F.lit(0))

    counted = split.select(*CAR, "behind", swaps(F.lit(1)).alias("swaps"), (swaps(on_track) * on_track).alias("passes"))
    total = lambda side, n: F.coalesce(F.sum(F.when(behind == side, n)), F.lit(0)).cast("long")
    by_stop = F.col("swaps") - F.col("passes")
    return counted.groupBy(*CAR).agg(
        total(0, F.col("passes")).alias("passes_made"), total(1, F.col("passes")).alias("passes_suffered"),
        total(0, by_stop).alias("pit_gained"), total(1, by_stop).alias("pit_lost"),
    )
