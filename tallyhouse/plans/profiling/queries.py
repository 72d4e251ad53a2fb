"""Profiling queries for ``national_feed`` and ``municipal_feed``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.profiling.columns import profile_columns
from tallyhouse.sources.tables import read_table


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: missing and numeric counts, max length, estimated cardinality."""

    def profile_feed(feed_name: str, high_cardinality: Sequence[str]) -> DataFrame:
        feed_df = read_table(spark, data_dir, f"{feed_name}_feed")
        low_cardinality = [
            name
            for name in feed_df.columns
            if name not in ("line_no", *high_cardinality)
        ]
        return profile_columns(feed_df, high_cardinality, low_cardinality).select(
            F.lit(feed_name).alias("feed"), "*"
        )

    national_df = profile_feed("national", ["cumulative_cases", "cumulative_deaths"])
    municipal_df = profile_feed(
        "municipal", ["municipio", "codigo_municipio", "poblacion"]
    )
    return national_df.unionByName(municipal_df)
