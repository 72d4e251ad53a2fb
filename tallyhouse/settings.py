"""Settings for a load and readers for their JSON config file."""

import json
import os
from dataclasses import KW_ONLY, asdict, dataclass
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tallyhouse.defaults import BATCH_SIZE
from tallyhouse.folders import Folder
from tallyhouse.rules import CleaningRules
from tallyhouse.sinks.jdbc import JdbcDatabase
from tallyhouse.sinks.transactions import LiveDatabase


@dataclass(frozen=True)
class LoadSettings(CleaningRules):
    """The cleaning rules, target and write options for a load."""

    target: str
    """The warehouse folder."""
    _: KW_ONLY
    batch_size: int = BATCH_SIZE
    append: bool = False
    """Append to the existing tables instead of overwriting them."""
    load_id: str | None = None
    """Idempotency key. Rerunning with the same ID resumes the load and never repeats it."""
    installments: int = 1
    """Number of commits for the municipal facts, which bounds the work lost to an interruption."""

    def __post_init__(self):
        super().__post_init__()
        self._require_integers(1, "batch_size", "installments")

    def decisive(self) -> dict[str, Any]:
        """Return the settings that affect the loaded data, as JSON-compatible values."""
        values = json.loads(json.dumps(asdict(self)))
        return {
            k: v
            for k, v in values.items()
            if k not in ("target", "load_id", "installments")
        }


@dataclass(frozen=True)
class JobSettings:
    """Settings for a job that loads the national and municipal CSV folders."""

    national_folder: str
    municipal_folder: str
    load: LoadSettings
    database: JdbcDatabase | None = None
    """A database that receives a copy of the loaded tables."""
    live_database: LiveDatabase | None = None
    """A shared database to insert batches into directly, instead of the tables in ``target``."""


def read_settings(spark: SparkSession, path: str) -> JobSettings:
    """Read a JSON object with both ``JobSettings`` and ``LoadSettings`` fields at the top level.

    ``path`` is a local file or a URI. ``${NAME}`` in a string value is expanded from the
    environment, which keeps passwords out of the file.
    """
    fields = json.loads(_read_text(spark, path), object_hook=_expand_env_vars)
    database = fields.pop("database", None)
    live_database = fields.pop("live_database", None)
    if database and live_database:
        raise ValueError(f"{path} names both a database and a live_database")
    try:
        return JobSettings(
            national_folder=fields.pop("national_folder"),
            municipal_folder=fields.pop("municipal_folder"),
            load=LoadSettings(**fields),
            database=JdbcDatabase(**database) if database else None,
            live_database=LiveDatabase(**live_database) if live_database else None,
        )
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"{path} lacks a setting or has an unknown one: {error}"
        ) from error


def read_load_settings(spark: SparkSession, path: str, **defaults: Any) -> LoadSettings:
    """Read ``LoadSettings`` from a JSON object, for loads from tables rather than files."""
    fields = json.loads(_read_text(spark, path), object_hook=_expand_env_vars)
    try:
        return LoadSettings(**defaults | fields)
    except TypeError as error:
        raise ValueError(
            f"{path} lacks a setting or has an unknown one: {error}"
        ) from error


def _read_text(spark: SparkSession, path: str) -> str:
    if not urlparse(path).scheme:
        return Path(path).read_text(encoding="utf-8")
    folder, _, file_name = path.rpartition("/")
    return Folder(spark, folder).read_text(file_name)


def _expand_env_vars(fields: dict[str, Any]) -> dict[str, Any]:
    return {
        name: os.path.expandvars(value) if isinstance(value, str) else value
        for name, value in fields.items()
    }
