"""Reading the ledger tables.

Tables are Parquet datasets named after the table, one per folder or file, under
a data directory given by the caller. Readers always pass the typed schema so
that column pruning and filter pushdown reach the scan and types never depend
on inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roastbook.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(path):
        return path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to every table of one data directory: ``Tables(spark, d).plan_facts``."""

    def __init__(self, spark: SparkSession, data_dir: str, **frames: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.frames = frames
        # Tables given as frames (for example the ledger read from a fact store) replace
        # the ones in data_dir; the others are read from it.
        for name, frame in frames.items():
            if name not in TABLES:
                raise ValueError(f"unknown table {name}")
            setattr(self, name, frame)

    def with_budget_round(self) -> Tables:
        """These tables with the workbooks of the budget round among the submitted ones."""
        return Tables(
            self.spark, self.data_dir, **self.frames | {
                "submissions": self.submissions.unionByName(self.budget_submissions),
                "sheet_cells": self.sheet_cells.unionByName(self.budget_cells),
            },
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
