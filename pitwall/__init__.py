"""pitwall: motor-racing analytics on Spark.

Loads raw circuits, races, teams, drivers, results, pit stops, lap times and
qualifying deliveries into processed tables, either as a full refresh or as
dated batches that replace only the races and seasons they touch, and
builds race reports, standings, dominance rankings and data checks from
them. Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
