"""The six raw tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILES_SCHEMA = (
    "file_id bigint, file_name string, fetched_at timestamp_ntz, csv_text string"
)

# municipal_feed has one column per day, so its schema is inferred from its files.
SCHEMAS = {
    "national_feed": (
        "line_no bigint, date_reported string, country_code string, country string, "
        "who_region string, new_cases string, cumulative_cases string, new_deaths string, "
        "cumulative_deaths string"
    ),
    "national_files": _FILES_SCHEMA,
    "municipal_files": _FILES_SCHEMA,
    "death_reports": (
        "report_id bigint, received_at timestamp_ntz, codigo_municipio bigint, fecha date, "
        "muertes bigint"
    ),
    "municipality_records": (
        "record_id bigint, received_at timestamp_ntz, codigo_municipio bigint, "
        "nombre_municipio string, codigo_departamento int, poblacion bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a batch DataFrame."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark can only stream a single file through a glob, so the braces turn the name into one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def split_by_arrival(df: DataFrame, arrival_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows at the approximate median arrival time, to ingest a backlog in two runs."""
    median = df.agg(
        F.percentile_approx(arrival_column, 0.5, 100).cast("string")
    ).first()[0]
    is_earlier = F.col(arrival_column) <= F.lit(median).cast("timestamp_ntz")
    return df.filter(is_earlier), df.filter(~is_earlier)
