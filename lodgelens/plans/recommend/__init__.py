"""Queries that parse stay requests and rank catalogue stays for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lodgelens.operators.search_results import normalize
from lodgelens.session import work_dir
from lodgelens.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


def normalize_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web-search payloads parsed into the candidate schema; unparseable rows left out."""
    parsed, _ = normalize(read_table(spark, tables_dir, "search_results"))
    return parsed


def write_search_results(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the parsed candidates, and the unparseable records with their error as a quarantine table."""
    parsed, rejected = normalize(read_table(spark, tables_dir, "search_results"))
    parsed.write.parquet(f"{out_dir}/candidates")
    rejected.write.parquet(f"{out_dir}/search_quarantine")
