"""Reading the fact table from a relational database, split into parallel ranges."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolith.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class DatabaseSettings:
    host: str
    port: str
    name: str
    user: str
    password: str
    driver: str = "org.postgresql.Driver"

    @property
    def url(self) -> str:
        return f"jdbc:postgresql://{self.host}:{self.port}/{self.name}"

    def properties(self) -> dict[str, str]:
        return {"user": self.user, "password": self.password, "driver": self.driver}


def settings_from_env(env: dict[str, str] | None = None) -> DatabaseSettings:
    """Connection settings from DB_HOST, DB_PORT, DB_NAME, DB_USER and DB_PASSWORD.

    There is no default password: a missing DB_PASSWORD raises.
    """
    env = os.environ if env is None else env
    if not env.get("DB_PASSWORD"):
        raise KeyError("DB_PASSWORD is not set")
    return DatabaseSettings(
        host=env.get("DB_HOST", "localhost"),
        port=env.get("DB_PORT", "5432"),
        name=env.get("DB_NAME", "postgres"),
        user=env.get("DB_USER", "postgres"),
        password=env["DB_PASSWORD"],
    )


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``parts`` ranges over [lower, upper].

    The first range also takes NULLs and values below ``lower``, the last
    values above ``upper``, so every row falls in exactly one range.
    """
    parts = max(1, parts)
    step = max(1, -(-(upper - lower + 1) // parts))
    bounds = [lower + i * step for i in range(1, parts)]
    bounds = [b for b in bounds if b <= upper]
    if not bounds:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_fact_table(
    spark: SparkSession,
    table: str = "on_time_performance",
    settings: DatabaseSettings | None = None,
    split_column: str = "Year",
    lower: int = 1987,
    upper: int = 2030,
    parts: int = 8,
) -> DataFrame:
    """Read the whole table with one connection per range, fact columns in table order."""
    s = settings or settings_from_env()
    df = spark.read.jdbc(
        s.url, table, predicates=range_predicates(split_column, lower, upper, parts), properties=s.properties()
    )
    return df.select(*FACT_COLUMNS)
