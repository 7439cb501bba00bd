"""Ready-to-run jobs over a folder of raw delivery tables.

Each function takes a Spark session and the folder holding the raw tables
(``<folder>/<dataset>.parquet``, every delivery tagged with ``file_date``)
and returns a DataFrame. Read-only reports build a lazy plan. Load jobs
write their layers into a new folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they stored, read back.

Jobs that take a delivery date use the latest delivery found in the raw
results, so they describe the state after every delivery so far.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import audit_clock, full_name
from pitwall.operators import laps, quality, stats
from pitwall.operators.conform import PARTITION_COLUMN, conform_full
from pitwall.operators.dominance import dominance, rank_dominance, scored_finishes, season_trend
from pitwall.operators.effects import driver_and_car_effects
from pitwall.operators.enrich import (
    RACE_RESULT_COLUMNS,
    batch_race_results,
    enrich_current,
    latest_per_race,
    enriched_results as _enriched_results,
    race_report as _race_report,
    race_results_current as _race_results_current,
)
from pitwall.operators.forecast import forecast_podiums, learn_podiums, starts
from pitwall.operators.history import dimension_versions
from pitwall.operators.ranking import rank_descending
from pitwall.operators.rating import driver_scores
from pitwall.operators.season import season_chances
from pitwall.operators.standings import (
    CONSTRUCTOR,
    DRIVER,
    affected_seasons as _affected_seasons,
    dense_standings,
    delivery_seasons,
    wins_standings,
)
from pitwall.plans import full_refresh as _full, guarded as _guarded, incremental as _inc
from pitwall.plans.changes import follow_standings
from pitwall.plans.layout import Layout
from pitwall.plans.withdrawal import stored_points, withdraw_delivery as _withdraw
from pitwall.session import run_folder
from pitwall.sinks.catalog import create_layer_database, describe_table, temp_view
from pitwall.sinks.writers import write_path, write_table
from pitwall.sources.deliveries import DeliveryTables, collect_delivery_dates
from pitwall.sources.schemas import DIMENSIONS, raw_schema

# Data-source label stored in the lineage columns of the registered loads.
DATA_SOURCE = "raw-deliveries"


def _tables(spark: SparkSession, folder: str) -> DeliveryTables:
    return DeliveryTables(spark, folder)


def latest_result_delivery(tables: DeliveryTables) -> str:
    """The latest delivery date of the raw results (one value to the driver)."""
    return tables.read("results").select(F.max("file_date")).first()[0]


# ---- full-load ingestion -------------------------------------------------------

def _ingest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Conform one raw dataset into a new processed folder and read it back.

    Dimensions take the latest snapshot, facts the latest delivery of each
    race. Races are stored by season and results by race.
    """
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, f"ingest-{name}")
    df = conform_full(_full.select_current(tables.read(name), name), name)
    part = PARTITION_COLUMN.get(name)
    path = layout.processed_path(name)
    write_path(df, path, layout.fmt, [part] if part else None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of circuits: renamed, url dropped, ingestion stamp."""
    return _ingest(spark, folder, "circuits")


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of races with their start timestamp, stored by season."""
    return _ingest(spark, folder, "races")


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of teams: renamed, url dropped, ingestion stamp."""
    return _ingest(spark, folder, "constructors")


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of drivers with the name flattened to one text."""
    return _ingest(spark, folder, "drivers")


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the current results, stored by race."""
    return _ingest(spark, folder, "results")


def ingest_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the current pit stops."""
    return _ingest(spark, folder, "pit_stops")


def ingest_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the current lap times, the largest dataset."""
    return _ingest(spark, folder, "lap_times")


def ingest_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the current qualifying."""
    return _ingest(spark, folder, "qualifying")


# ---- enriched results, report and standings ---------------------------------

def enriched_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results joined once to races, circuits, drivers and teams, stored once.

    The join is written to the presentation layer of a new run folder and
    returned from storage, so later readers never repeat it.
    """
    path = f"{run_folder(spark, 'enriched')}/presentation/enriched_results"
    df = _enriched_results(_tables(spark, folder))
    write_path(df, path)
    return spark.read.schema(df.schema).parquet(path)


def race_report(spark: SparkSession, folder: str) -> DataFrame:
    """Result sheet of the 2020 Abu Dhabi Grand Prix, written to the presentation layer."""
    path = f"{run_folder(spark, 'race-report')}/presentation/race_results"
    report = _race_report(_enriched_results(_tables(spark, folder)))
    write_path(report, path)
    return (spark.read.schema(report.schema).parquet(path)
            .orderBy(F.col("points").desc_nulls_last()))


def driver_standings_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings per season, dense-ranked, written to the presentation layer."""
    path = f"{run_folder(spark, 'driver-standings')}/presentation/driver_standings"
    df = dense_standings(_enriched_results(_tables(spark, folder)), DRIVER)
    write_path(df, path)
    return spark.read.schema(df.schema).parquet(path)


def constructor_standings_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings per season, dense-ranked, written to the presentation layer."""
    path = f"{run_folder(spark, 'team-standings')}/presentation/constructor_standings"
    df = dense_standings(_enriched_results(_tables(spark, folder)), CONSTRUCTOR)
    write_path(df, path)
    return spark.read.schema(df.schema).parquet(path)


def race_results_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation race results after all deliveries (declarative form)."""
    return _race_results_current(_tables(spark, folder))


def driver_standings_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings by points then wins, from the incremental race results."""
    return wins_standings(_race_results_current(_tables(spark, folder)), DRIVER)


def constructor_standings_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Team standings by points then wins, from the incremental race results."""
    return wins_standings(_race_results_current(_tables(spark, folder)), CONSTRUCTOR)


# ---- scored finishes and dominance --------------------------------------------

def calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Top-ten finishes scored 10 down to 1, replacing the stored table as a whole."""
    path = f"{run_folder(spark, 'scored')}/presentation/calculated_race_results"
    df = scored_finishes(_tables(spark, folder))
    write_path(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _dominance(folder: str, spark: SparkSession, name: str) -> DataFrame:
    by, n, lo, hi = _full.DOMINANCE_ANALYSES[name]
    return dominance(scored_finishes(_tables(spark, folder)), by, n, lo, hi)


def dominant_drivers_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes, by mean score."""
    return _dominance(folder, spark, "dominant_drivers_all_time")


def dominant_drivers_2011_2020(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes in 2011-2020."""
    return _dominance(folder, spark, "dominant_drivers_2011_2020")


def dominant_drivers_2001_2010(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes in 2001-2010."""
    return _dominance(folder, spark, "dominant_drivers_2001_2010")


def dominant_teams_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes, by mean score."""
    return _dominance(folder, spark, "dominant_teams_all_time")


def dominant_teams_2011_2020(spark: SparkSession, folder: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes in 2011-2020."""
    return _dominance(folder, spark, "dominant_teams_2011_2020")


def dominant_teams_2001_2011(spark: SparkSession, folder: str) -> DataFrame:
    """Teams with at least 100 top-ten finishes in 2001-2011."""
    return _dominance(folder, spark, "dominant_teams_2001_2011")


def ranked_dominant_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant drivers with a rank, registered as the view ``v_dominant_drivers``."""
    ranked = rank_dominance(_dominance(folder, spark, "dominant_drivers_all_time"),
                            "driver_rank")
    return temp_view(ranked, "v_dominant_drivers")


def ranked_dominant_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Dominant teams with a rank, registered as the view ``v_dominant_teams``."""
    ranked = rank_dominance(_dominance(folder, spark, "dominant_teams_all_time"), "team_rank")
    return temp_view(ranked, "v_dominant_teams")


def top_drivers_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season figures of the ten best-ranked dominant drivers."""
    return season_trend(scored_finishes(_tables(spark, folder)), "driver_name", 50, 10)


def top_teams_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season figures of the five best-ranked dominant teams."""
    return season_trend(scored_finishes(_tables(spark, folder)), "team_name", 100, 5)


def dominance_by_range(spark: SparkSession, folder: str, by: str = "driver_name",
                       first_season: int | None = 2014, last_season: int | None = 2021,
                       min_finishes: int = 10) -> DataFrame:
    """The dominance analysis with its own grouping, season range and threshold."""
    groups = dominance(scored_finishes(_tables(spark, folder)), by, min_finishes,
                       first_season, last_season, name="name")
    return rank_dominance(groups, "rank")


# ---- data checks ----------------------------------------------------------------

def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Current result rows the enriched join drops, with the missing link."""
    return quality.orphan_results(_tables(spark, folder))


def duplicate_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows delivered more than once within a delivery."""
    return quality.duplicate_result_rows(_tables(spark, folder))


def unreadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with every field but the delivery date null, per table and delivery."""
    return quality.unreadable_rows(_tables(spark, folder))


def superseded_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose results were delivered more than once."""
    return quality.superseded_deliveries(_tables(spark, folder))


def late_race_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose results first arrived after the expected delivery."""
    return quality.late_race_deliveries(_tables(spark, folder))


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: result rows, races, seasons and corrections."""
    return quality.delivery_manifest(_tables(spark, folder))


def constructor_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Teams renamed between consecutive snapshots."""
    return quality.constructor_name_changes(_tables(spark, folder))


def driver_team_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with more than one team in a season."""
    return quality.driver_team_changes(enrich_current(_tables(spark, folder)))


def unparsed_race_times(spark: SparkSession, folder: str) -> DataFrame:
    """Races of the latest snapshot without a valid start timestamp."""
    return quality.unparsed_race_times(_tables(spark, folder))


def namesake_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Driver names shared by several ids, also after Unicode normalization."""
    return quality.namesake_drivers(_tables(spark, folder))


# ---- statistics -----------------------------------------------------------------

def race_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Winner of every race with name, team and circuit."""
    return stats.race_winners(enrich_current(_tables(spark, folder)))


def youngest_winners(spark: SparkSession, folder: str) -> DataFrame:
    """The ten youngest race winners at their first win, ties included."""
    return stats.youngest_winners(enrich_current(_tables(spark, folder)))


def qualifying_best_times(spark: SparkSession, folder: str) -> DataFrame:
    """Best parsed qualifying time per driver and race."""
    return stats.qualifying_best_times(_tables(spark, folder))


def team_points_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's share of a season's points."""
    return stats.team_points_share(enrich_current(_tables(spark, folder)))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Career seasons, starts, wins, podiums and points per driver."""
    return stats.driver_career_summary(enrich_current(_tables(spark, folder)))


def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest lap of each race and every driver who set it."""
    return stats.fastest_lap_per_race(_tables(spark, folder))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stops and stationary time per driver and race."""
    return stats.pit_stop_summary(_tables(spark, folder))


def lap_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per race."""
    return stats.lap_time_percentiles(_tables(spark, folder))


def distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct starters per season."""
    return stats.distinct_drivers_per_season(_tables(spark, folder))


def laps_led(spark: SparkSession, folder: str) -> DataFrame:
    """Laps led per driver and race."""
    return stats.laps_led(_tables(spark, folder))


def grid_vs_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    return stats.grid_vs_finish(_tables(spark, folder))


def pole_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How often the pole sitter won, per season."""
    return stats.pole_conversion(_tables(spark, folder))


def circuit_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Wins per driver at each circuit."""
    return stats.circuit_winners(enrich_current(_tables(spark, folder)))


def nationality_points_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Points and drivers per nationality and season."""
    return stats.nationality_points_by_season(enrich_current(_tables(spark, folder)))


def team_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Starts, retirements and finishing rate per team and season."""
    return stats.team_reliability(enrich_current(_tables(spark, folder)))


def standings_after_each_race(spark: SparkSession, folder: str) -> DataFrame:
    """Running season points of each driver after every race."""
    return stats.standings_after_each_race(enrich_current(_tables(spark, folder)))


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Pace and tyre wear of every driver between pit stops."""
    return laps.stint_pace(_tables(spark, folder))


def lap_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each driver's lap times in each race."""
    return laps.lap_time_consistency(_tables(spark, folder))


def race_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps to the leader and to the car ahead after every lap."""
    return laps.race_trace(_tables(spark, folder))


def qualifying_to_race_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Grid position against qualifying position per driver and season."""
    return laps.qualifying_to_race_gap(_tables(spark, folder))


def driver_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of all eras rated by whom they beat, with their rank."""
    tables = _tables(spark, folder)
    names = tables.latest("drivers").select(F.col("driverId").alias("driver_id"), full_name("name").alias("driver_name"))
    ranked = rank_descending(driver_scores(tables.current("results")), "score")
    return ranked.join(names, "driver_id", "left").select("driver_id", "driver_name", "races", "score", "rank")


def podium_forecast(spark: SparkSession, folder: str, last_learned: int = 2010) -> DataFrame:
    """Chance of a podium for every start after ``last_learned``, by a model of the seasons up to it.

    The model is stored in the presentation layer. Without any start to learn from, the
    chance is a half.
    """
    tables = _tables(spark, folder)
    rows = starts(tables.current("results"), tables.latest("races"))
    path = f"{run_folder(spark, 'podiums')}/presentation/podium_model"
    known, new = rows.where(F.col("race_year") <= last_learned), rows.where(F.col("race_year") > last_learned)
    if known.isEmpty():
        return new.select("race_id", "driver_id", "race_year", F.lit(0.5).alias("probability"), "podium")
    learn_podiums(known, path)
    return forecast_podiums(new, path)


def season_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's chance of the running season's title and of its top three."""
    tables = _tables(spark, folder)
    return season_chances(tables.current("results").distinct(), tables.latest("races"))


def driver_or_car(spark: SparkSession, folder: str) -> DataFrame:
    """Score per start that each driver reaches in an average car, and each car with an average driver.

    Places one to ten score 10 to 1. A car is a team in one season.
    """
    tables = _tables(spark, folder)
    races = tables.latest("races").select("raceId", F.col("year").alias("race_year"))
    none = F.lit(None).cast("int")
    starts = (tables.current("results").distinct().where("driverId is not null and constructorId is not null").join(races, "raceId")
              .select(F.struct(F.col("driverId").alias("id"), none.alias("race_year")).alias("driver"),
                      F.struct(F.col("constructorId").alias("id"), "race_year").alias("car"),
                      F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0).alias("score")))
    return driver_and_car_effects(starts).select("kind", "key.id", "key.race_year", "starts", "expected")


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each circuit, team, driver and race changed, and which columns.

    Every dimension's versions are stored with their values, in a table
    ``<dimension>_history`` of the processed layer.
    """
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "history")
    create_layer_database(spark, layout.processed_db, layout.processed)
    found = []
    for name in DIMENSIONS:
        key = raw_schema(name).fieldNames()[0]
        table = layout.processed_table(f"{name}_history")
        write_table(dimension_versions(tables.read(name), key), table, layout.fmt,
                    path=layout.processed_path(f"{name}_history"))
        found.append(spark.table(table).select(F.lit(name).alias("dataset"), F.col(key).alias("id"),
                                               "valid_from", "valid_to", "changed"))
    return reduce(DataFrame.unionByName, found)


# ---- full loads ---------------------------------------------------------------------

def full_refresh_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Full load to folders; ``(dataset, rows)`` for the eleven outputs."""
    layout = Layout.for_run(spark, "full-paths")
    return _full.full_refresh_paths(spark, _tables(spark, folder), layout)


def full_refresh_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Full load to catalog tables with the analyses; twenty-two outputs."""
    layout = Layout.for_run(spark, "full-tables")
    return _full.full_refresh_tables(spark, _tables(spark, folder), layout)


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, format, partitioning and location of each processed table after a full load."""
    layout = Layout.for_run(spark, "describe")
    tables = _tables(spark, folder)
    _full.create_databases(spark, layout)
    _full.register_raw_tables(spark, tables, layout)
    stamp = audit_clock(_dt.datetime.now(_dt.timezone.utc))
    out = None
    for name, _ in _full.ingest_to_tables(spark, layout, stamp):
        table = layout.processed_table(name.removeprefix("ingest_"))
        d = describe_table(spark, table).select(F.lit(table).alias("table_name"), "*")
        out = d if out is None else out.unionByName(d)
    return out


# ---- incremental loads ------------------------------------------------------------

def _fact_load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply every delivery's rows of one fact table in date order; stored state."""
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, f"load-{name}")
    where = None
    for file_date in collect_delivery_dates(tables.read(name)):
        where = _inc.load_fact_batch(tables, name, file_date, DATA_SOURCE, layout)
    return _inc.read_stored(spark, layout, where)


def load_results_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results after each delivery replaced the races it carries."""
    return _fact_load(spark, folder, "results")


def load_pit_stops_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pit stops after each delivery replaced the races it carries."""
    return _fact_load(spark, folder, "pit_stops")


def load_lap_times_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lap times after each delivery replaced the races it carries."""
    return _fact_load(spark, folder, "lap_times")


def load_qualifying_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored qualifying after each delivery replaced the races it carries."""
    return _fact_load(spark, folder, "qualifying")


def _snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, f"snapshot-{name}")
    where = _inc.snapshot_batch(tables, name, latest_result_delivery(tables), DATA_SOURCE,
                                layout)
    return spark.table(layout.processed_table(name)).select(*where.schema.fieldNames())


def snapshot_circuits_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Circuits snapshot of the latest delivery with lineage columns."""
    return _snapshot(spark, folder, "circuits")


def snapshot_constructors_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Teams snapshot of the latest delivery with lineage columns."""
    return _snapshot(spark, folder, "constructors")


def snapshot_drivers_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers snapshot of the latest delivery with lineage columns."""
    return _snapshot(spark, folder, "drivers")


def snapshot_races_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Races snapshot of the latest delivery, stored by season."""
    return _snapshot(spark, folder, "races")


def race_results_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation rows of the latest delivery, replacing its races in storage."""
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "race-results-batch")
    where = _inc.write_race_results(batch_race_results(tables, latest_result_delivery(tables)),
                                    layout)
    return _inc.read_stored(spark, layout, where)


def race_results_current(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation race results after every delivery, applied in date order.

    Each delivery's rows replace the race partitions they contain, one
    write per delivery, as the incremental load does.
    """
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "race-results")
    stamp = audit_clock(_dt.datetime.now(_dt.timezone.utc))
    where = None
    for file_date in tables.dates():
        where = _inc.write_race_results(batch_race_results(tables, file_date, stamp), layout)
    return _inc.read_stored(spark, layout, where).select(*RACE_RESULT_COLUMNS)


def affected_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons touched by the latest delivery."""
    tables = _tables(spark, folder)
    file_date = latest_result_delivery(tables)
    return _affected_seasons(batch_race_results(tables, file_date), file_date)


def _refresh(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Apply the season refresh of every delivery in date order; stored standings.

    For each delivery D the presentation state after D (latest delivery of
    each race up to D) gives the seasons D touched, which are recomputed from
    all their rows and replace only their ``race_year`` partitions.
    """
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, f"refresh-{entity}")
    all_rows = batch_race_results(tables).drop("created_date").checkpoint()  # joined once for all deliveries
    where = None
    for file_date in tables.dates():
        state = latest_per_race(all_rows.filter(F.col("file_date") <= F.lit(file_date)))
        seasons = delivery_seasons(tables.read("races"), tables.at("results", file_date), file_date)
        where = _inc.refresh_standings(state, seasons, entity, layout)
    return _inc.read_stored(spark, layout, where)


def refresh_driver_standings_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Stored driver standings after each delivery refreshed the seasons it touched."""
    return _refresh(spark, folder, DRIVER)


def refresh_constructor_standings_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Stored team standings after each delivery refreshed the seasons it touched."""
    return _refresh(spark, folder, CONSTRUCTOR)


def standings_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery of results changed in the driver standings."""
    tables = _tables(spark, folder)
    return follow_standings(tables, Layout.for_run(spark, "changes"), collect_delivery_dates(tables.read("results")))


def guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Races delivered again: replaced, or held back because rows were missing."""
    return _guarded.guarded_load(_tables(spark, folder), DATA_SOURCE, Layout.for_run(spark, "guarded"))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest delivery after the earlier ones; stored rows per dataset."""
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "incremental")
    return _inc.replay_all_batches(tables, DATA_SOURCE, layout)


def replay_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild both layers from empty, one pass per delivery in date order."""
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "replay")
    return _inc.replay_all_batches(tables, DATA_SOURCE, layout)


def withdraw_delivery(spark: SparkSession, folder: str, file_date: str = "2021-04-18") -> DataFrame:
    """Load every delivery, then take one back; rows and points of each partition left."""
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "withdrawal")
    _inc.replay_all_batches(tables, DATA_SOURCE, layout)
    _withdraw(tables, file_date, DATA_SOURCE, layout)
    return stored_points(layout, spark)


def resume_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the latest delivery again after a run that stopped after its fact loads."""
    tables = _tables(spark, folder)
    layout = Layout.for_run(spark, "resume")
    dates = tables.dates()
    last = dates[-1]
    for file_date in dates[:-1]:
        _inc.incremental_load(tables, file_date, DATA_SOURCE, layout)
    _inc.incremental_load(tables, last, DATA_SOURCE, layout, stop_after="load_lap_times_batch")
    return _inc.incremental_load(tables, last, DATA_SOURCE, layout)
