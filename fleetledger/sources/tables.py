"""Access to the landed source tables.

Each table lives as Parquet under one folder, one file or directory per
table. Reading through here keeps every scan lazy: Catalyst prunes columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The mirrored source tables, the landed rate and the operational captures.
SOURCE_TABLES = (
    "branches",
    "vehicle_groups",
    "advisors",
    "fx_rates",
    "vehicles",
    "reservations",
    "reservation_feed",
    "rentals",
    "rental_charges",
    "reservation_charges",
    "invoices",
    "manual_states",
)

# Key columns of every table that has one.
TABLE_KEYS = {
    "branches": ("brnc_code",),
    "vehicle_groups": ("vhgr_crs",),
    "advisors": ("codigo_silver",),
    "fx_rates": ("vigenciadesde",),
    "vehicles": ("vhcl_int_num",),
    "reservations": ("rsrv_resn",),
    "rentals": ("rntl_mvnr",),
    "rental_charges": ("chra_mvnr", "chra_konr", "chra_inty", "chra_pos", "chra_mser"),
    "reservation_charges": ("chrs_resn", "chrs_konr", "chrs_inty", "chrs_pos"),
    "invoices": ("invoice_id",),
    "manual_states": ("id",),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one landed table, with the columns that its files have now."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy, cached-by-name access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
