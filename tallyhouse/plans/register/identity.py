"""Entity resolution for municipalities registered under more than one code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import normalize_name
from tallyhouse.operators.aggregates import keep_last
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup, measure
from tallyhouse.operators.near_matches import find_one_edit_pairs
from tallyhouse.plans.register.records import CODE, RECORD_ORDER, filter_usable_records
from tallyhouse.scratch import checkpoint
from tallyhouse.session import get_shuffle_partitions

_DEPARTMENT = "codigo_departamento"


def find_name_variants(records: DataFrame) -> DataFrame:
    """Find code pairs in the same department whose normalized names are within edit distance 1.

    Matching runs on distinct names, and only the matched names are expanded to their codes.
    """
    names = measure(
        _normalise_names(
            keep_last(filter_usable_records(records), [CODE], RECORD_ORDER)
        )
    )
    exact_matches = _find_shared_names(names.df).select(
        _DEPARTMENT, F.col("name").alias("text_a"), F.col("name").alias("text_b")
    )
    matches = find_one_edit_pairs(names.df, [_DEPARTMENT], "name").unionByName(
        exact_matches
    )

    left_codes = lookup(
        names.df.toDF(_DEPARTMENT, "text_a", "a"), matches, [_DEPARTMENT, "text_a"]
    )
    # Repartition by code to avoid skew when generating pairs for a name with many codes.
    repartitioned = left_codes.repartition(
        get_shuffle_partitions(records.sparkSession), "a"
    )
    pairs = lookup(
        repartitioned,
        names.renamed(_DEPARTMENT, "text_b", "b"),
        [_DEPARTMENT, "text_b"],
    )
    names_differ = F.col("text_a") != F.col("text_b")
    return pairs.filter(names_differ | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("code_a"),
        F.greatest("a", "b").alias("code_b"),
        _DEPARTMENT,
        names_differ.cast("int").alias("distance"),
    )


def resolve_identity_groups(records: DataFrame) -> DataFrame:
    """Assign each code to an identity group using connected components.

    Two codes are linked if they ever had the same normalized name in the same department. A group
    is identified by its smallest code, and its ``current_code`` comes from its latest record.
    """
    usable_records = filter_usable_records(records)
    names = checkpoint(_normalise_names(usable_records).distinct())
    # Linking each code to the smallest code with the same name needs only one edge per code.
    edges = lookup(names, _find_shared_names(names), [_DEPARTMENT, "name"]).select(
        CODE, "smallest_code"
    )
    components = measure(connected_components(edges).toDF(CODE, "component"))

    latest_records = keep_last(
        usable_records.select(CODE, *RECORD_ORDER), [CODE], RECORD_ORDER
    )
    members = latest_records.join(components.hinted(), CODE, "left")
    groups = (
        members.dropna(subset=["component"])
        .groupBy("component")
        .agg(
            F.min(CODE).alias("group_code"),
            F.count("*").alias("group_size"),
            F.max_by(CODE, F.struct(*RECORD_ORDER)).alias("current_code"),
        )
    )
    return lookup(members, groups, ["component"], "left").select(
        CODE,
        F.coalesce("group_code", CODE).alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("current_code", CODE).alias("current_code"),
    )


def _normalise_names(records: DataFrame) -> DataFrame:
    names = records.select(
        _DEPARTMENT, normalize_name(F.col("nombre_municipio")).alias("name"), CODE
    )
    return names.filter(F.col("name") != "")


def _find_shared_names(names: DataFrame) -> DataFrame:
    """Return names shared by multiple codes in a department, with the smallest code for each."""
    name_stats = names.groupBy(_DEPARTMENT, "name").agg(
        F.min(CODE).alias("smallest_code"), F.count("*").alias("codes")
    )
    return name_stats.filter("codes > 1").drop("codes")
