"""Full loads: rebuild the processed and presentation layers from raw data.

Two targets share the same transformations:

* folders (``full_refresh_paths``): eight processed folders, then the race
  report and both dense standings;
* catalog tables (``full_refresh_tables``): raw tables registered over the
  raw files, processed and presentation tables in one format, the scored
  finishes and all ten dominance analyses.

Dimensions take their latest snapshot; facts take, for each race, its
latest delivery. One audit time stamps the whole run. The enriched results
are computed once, stored, and read back by the report and the standings,
instead of repeating the five-table join for each output.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import audit_clock
from pitwall.operators.conform import PARTITION_COLUMN, conform_full
from pitwall.operators.dominance import dominance, rank_dominance, score_finishes, season_trend
from pitwall.operators.enrich import ENRICHED_COLUMNS, enrich_processed, race_report
from pitwall.operators.standings import CONSTRUCTOR, DRIVER, dense_standings
from pitwall.plans.layout import Layout
from pitwall.sinks.catalog import (
    create_layer_database,
    register_table,
    replace_table_as_select,
    temp_view,
)
from pitwall.sinks.writers import write_path, write_table
from pitwall.sources.deliveries import DeliveryTables, current_rows, latest_snapshot
from pitwall.sources.schemas import DATASETS, DIMENSIONS, raw_schema

INGEST_OUTPUTS = [f"ingest_{name}" for name in DATASETS]

# The ten dominance analyses: name -> (grouping column, threshold, first, last season).
DOMINANCE_ANALYSES = {
    "dominant_drivers_all_time": ("driver_name", 50, None, None),
    "dominant_drivers_2011_2020": ("driver_name", 50, 2011, 2020),
    "dominant_drivers_2001_2010": ("driver_name", 50, 2001, 2010),
    "dominant_teams_all_time": ("team_name", 100, None, None),
    "dominant_teams_2011_2020": ("team_name", 100, 2011, 2020),
    "dominant_teams_2001_2011": ("team_name", 100, 2001, 2011),
}


def select_current(df: DataFrame, name: str) -> DataFrame:
    """Latest snapshot of a dimension, or current rows of a fact."""
    return latest_snapshot(df) if name in DIMENSIONS else current_rows(df)


def _counts(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
            .select(F.lit(name).alias("dataset"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def dominance_outputs(scored: DataFrame) -> dict[str, DataFrame]:
    """The ten dominance analyses over one scored-finishes table.

    The two rankings are registered as the session views
    ``v_dominant_drivers`` and ``v_dominant_teams``.
    """
    out = {name: dominance(scored, by, n, lo, hi)
           for name, (by, n, lo, hi) in DOMINANCE_ANALYSES.items()}
    drivers = rank_dominance(out["dominant_drivers_all_time"], "driver_rank")
    teams = rank_dominance(out["dominant_teams_all_time"], "team_rank")
    temp_view(drivers, "v_dominant_drivers")
    temp_view(teams, "v_dominant_teams")
    out["ranked_dominant_drivers"] = drivers
    out["ranked_dominant_teams"] = teams
    out["top_drivers_by_season"] = season_trend(scored, "driver_name", 50, 10)
    out["top_teams_by_season"] = season_trend(scored, "team_name", 100, 5)
    return out


def full_refresh_paths(spark: SparkSession, raw: DeliveryTables, layout: Layout,
                       clock: _dt.datetime | None = None) -> DataFrame:
    """Rebuild eight processed folders and three presentation folders.

    Races are stored by season and results by race, as the readers expect;
    each write replaces its folder. Returns ``(dataset, rows)`` for the
    eleven outputs, counted from what was written.
    """
    stamp = audit_clock(clock or _dt.datetime.now(_dt.timezone.utc))
    written: list[tuple[str, DataFrame]] = []
    for name in DATASETS:
        df = conform_full(select_current(raw.read(name), name), name, stamp)
        part = PARTITION_COLUMN.get(name)
        path = layout.processed_path(name)
        write_path(df, path, layout.fmt, [part] if part else None)
        # Each folder is listed once, for the count and the joins below.
        written.append((f"ingest_{name}", layout.read(spark, path, df.schema)))

    proc = {name.removeprefix("ingest_"): df for name, df in written}
    enriched = enrich_processed(proc["results"], proc["races"], proc["circuits"], proc["drivers"],
                                proc["constructors"]).select(*ENRICHED_COLUMNS)
    write_path(enriched, layout.presentation_path("enriched_results"), layout.fmt)
    stored = layout.read(spark, layout.presentation_path("enriched_results"))

    outputs = {
        "race_report": race_report(stored, stamp=stamp),
        "driver_standings_dense": dense_standings(stored, DRIVER),
        "constructor_standings_dense": dense_standings(stored, CONSTRUCTOR),
    }
    folders = {"race_report": "race_results", "driver_standings_dense": "driver_standings",
               "constructor_standings_dense": "constructor_standings"}
    for name, df in outputs.items():
        path = layout.presentation_path(folders[name])
        write_path(df, path, layout.fmt)
        written.append((name, layout.read(spark, path)))
    return _counts(written)


def register_raw_tables(spark: SparkSession, raw: DeliveryTables, layout: Layout) -> None:
    """Define the raw tables over the raw delivery files, with declared schemas."""
    for name in DATASETS:
        register_table(spark, f"{layout.raw_db}.{name}", raw.path(name), "parquet",
                       raw_schema(name, with_delivery=True))


def create_databases(spark: SparkSession, layout: Layout) -> None:
    """Create the raw, processed and presentation databases first."""
    create_layer_database(spark, layout.raw_db)
    create_layer_database(spark, layout.processed_db, layout.processed)
    create_layer_database(spark, layout.presentation_db, layout.presentation)


def ingest_to_tables(spark: SparkSession, layout: Layout, stamp) -> list[tuple[str, DataFrame]]:
    """Conform the eight raw tables into processed tables (external, one format)."""
    written = []
    for name in DATASETS:
        raw_df = spark.table(f"{layout.raw_db}.{name}")
        df = conform_full(select_current(raw_df, name), name, stamp)
        table = layout.processed_table(name)
        write_table(df, table, layout.fmt, path=layout.processed_path(name))
        written.append((f"ingest_{name}", spark.table(table)))
    return written


def full_refresh_tables(spark: SparkSession, raw: DeliveryTables, layout: Layout,
                        clock: _dt.datetime | None = None) -> DataFrame:
    """Full load to catalog tables, then scored finishes and the analyses.

    Returns ``(dataset, rows)`` for the twenty-two outputs.
    """
    stamp = audit_clock(clock or _dt.datetime.now(_dt.timezone.utc))
    create_databases(spark, layout)
    register_raw_tables(spark, raw, layout)
    written = ingest_to_tables(spark, layout, stamp)

    t = {name: spark.table(layout.processed_table(name)) for name in DATASETS}
    enriched = enrich_processed(t["results"], t["races"], t["circuits"], t["drivers"],
                                t["constructors"]).select(*ENRICHED_COLUMNS)
    enriched_table = layout.presentation_table("enriched_results")
    write_table(enriched, enriched_table, layout.fmt,
                path=layout.presentation_path("enriched_results"))
    stored = spark.table(enriched_table)
    outputs = {
        "race_report": ("race_results", race_report(stored, stamp=stamp)),
        "driver_standings_dense": ("driver_standings", dense_standings(stored, DRIVER)),
        "constructor_standings_dense": ("constructor_standings",
                                        dense_standings(stored, CONSTRUCTOR)),
    }
    for name, (table, df) in outputs.items():
        full = layout.presentation_table(table)
        write_table(df, full, layout.fmt, path=layout.presentation_path(table))
        written.append((name, spark.table(full)))

    scored_table = layout.presentation_table("calculated_race_results")
    replace_table_as_select(
        spark, scored_table,
        score_finishes(t["results"], t["drivers"], t["constructors"], t["races"]),
        layout.fmt, path=layout.presentation_path("calculated_race_results"))
    scored = spark.table(scored_table)
    written.append(("calculated_race_results", scored))
    written.extend(dominance_outputs(scored).items())
    return _counts(written)
