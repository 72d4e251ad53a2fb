"""Denormalise the four warehouse tables into one flat table for post-load analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.defaults import CAPITAL_CODE
from tallyhouse.operators.aggregates import keep_last
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.warehouse.tables import (
    DEATHS,
    DEPARTMENTS,
    MUNICIPALITIES,
    SUMMARY,
    Warehouse,
)
from tallyhouse.sinks.store import Table, partition_by_month

ANALYSIS = Table(
    "analysis",
    {
        DEATHS.key: "bigint",
        "fecha": "date",
        "codigo_municipio": "int",
        "nombre_municipio": "string",
        "poblacion": "int",
        **DEPARTMENTS.columns,
        "side": "string",
        "muertes": "int",
        "side_deaths": "int",
        "casos_nuevos": "int",
        "casos_acumulados": "int",
        "muertes_nuevas": "int",
        "muertes_acumuladas": "int",
    },
    partition_by_month("fecha"),
)


def denormalise_facts(
    warehouse: Warehouse, capital_code: int = CAPITAL_CODE
) -> DataFrame:
    """Return one row per fact, joined to its dimensions and left-joined to its daily summary.

    If appended loads stored multiple summaries for a date, the latest one is used.
    """
    locations = lookup(
        warehouse.read(MUNICIPALITIES), warehouse.read(DEPARTMENTS), [DEPARTMENTS.key]
    )
    latest_summaries = keep_last(warehouse.read(SUMMARY), ["fecha"], [SUMMARY.key])
    facts = lookup(warehouse.read(DEATHS), locations, [MUNICIPALITIES.key])
    in_capital = F.col(DEPARTMENTS.key) == capital_code
    region_columns = {
        "side": F.when(in_capital, "capital").otherwise("interior"),
        "side_deaths": F.when(in_capital, F.col("muertes_capital")).otherwise(
            F.col("muertes_interior")
        ),
    }
    return (
        lookup(facts, latest_summaries, ["fecha"], "left")
        .withColumns(region_columns)
        .select(*ANALYSIS.columns)
    )
