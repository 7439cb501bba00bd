"""Where each layer lives: one configured root and one database per layer.

Readers and writers of a layer share the same root, so a job never reads
a folder another job did not write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.session import run_folder


@dataclass(frozen=True)
class Layout:
    """Roots of the processed and presentation layers, databases and format."""

    processed: str
    presentation: str
    fmt: str = "parquet"
    raw_db: str = "racing_raw"
    processed_db: str = "racing_processed"
    presentation_db: str = "racing_presentation"

    @classmethod
    def under(cls, root: str, **kwargs) -> "Layout":
        root = root.rstrip("/")
        return cls(processed=f"{root}/processed", presentation=f"{root}/presentation", **kwargs)

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> "Layout":
        """A new folder and databases of its own, so that no run redefines another's tables."""
        root = run_folder(spark, label)
        name = "racing_" + root.rsplit("/", 1)[-1].replace("-", "_")
        return cls.under(root, raw_db=f"{name}_raw", processed_db=f"{name}_processed",
                         presentation_db=f"{name}_presentation")

    def processed_path(self, name: str) -> str:
        return f"{self.processed}/{name}"

    def presentation_path(self, name: str) -> str:
        return f"{self.presentation}/{name}"

    def snapshot_path(self, name: str, file_date: str) -> str:
        """Dated folder of one dimension snapshot."""
        return f"{self.processed}/{name}/{file_date}"

    def processed_table(self, name: str) -> str:
        return f"{self.processed_db}.{name}"

    def presentation_table(self, name: str) -> str:
        return f"{self.presentation_db}.{name}"

    def read(self, spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

