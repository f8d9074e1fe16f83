"""Access to the live databases: a document database for readings and forecasts, and a relational one for stations.

Both use standard Spark connectors, which must be on the classpath. Their camelCase field names are mapped here to and
from this library's column names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowcast.functions.targets import Target
from flowcast.sources.tables import DOCUMENT_FIELDS

# Maps each field of a published forecast document to its source column.
FORECAST_FIELDS = {
    "_id": "forecast_id",
    "station": "station_code",
    "sTime": "s_time",
    "num": "num",
    "stationName": "station_name",
}
# Maps each column of the stations table to its name and type in this library.
STATION_FIELDS = {
    "stationCode": ("station_code", "string"),
    "stationName": ("station_name", "string"),
    "isOpen": ("is_open", "int"),
}


@dataclass(frozen=True)
class Database:
    """A Spark connector and its options. ``name_option`` is the option key that selects a collection or table."""

    connector: str
    name_option: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def mongodb(cls, uri: str, database: str, **options: str) -> Database:
        """Configure a MongoDB database whose writes upsert by ``_id``, replacing the whole document."""
        upsert_options = {
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
        }
        return cls(
            "mongodb",
            "collection",
            {"connection.uri": uri, "database": database, **upsert_options, **options},
        )

    @classmethod
    def jdbc(cls, url: str, **options: str) -> Database:
        """Configure a JDBC database. ``options`` can supply credentials or enable partitioned reads of large tables."""
        return cls("jdbc", "dbtable", {"url": url, **options})

    def options_for(self, name: str) -> dict[str, str]:
        """Return all connector options for a collection or table."""
        return {**self.options, self.name_option: name}

    def read(
        self, spark: SparkSession, name: str, schema: str | None = None
    ) -> DataFrame:
        """Read a collection or table. Collections need an explicit ``schema``; tables provide their own."""
        return spark.read.options(**self.options_for(name)).load(
            format=self.connector, schema=schema
        )

    def write(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a collection or table in append mode."""
        df.write.options(**self.options_for(name)).save(
            format=self.connector, mode="append"
        )


@dataclass(frozen=True)
class LiveSystems:
    """A transit network's databases: ``documents`` for readings and forecasts, and ``directory`` for stations."""

    documents: Database
    directory: Database
    readings_collection: str = "readings"
    stations_table: str = "stations"

    @classmethod
    def from_settings(
        cls, documents: Mapping[str, str], directory: Mapping[str, str], **names: str
    ) -> LiveSystems:
        """Build an instance from the keyword arguments for ``Database.mongodb`` and ``Database.jdbc``."""
        return cls(Database.mongodb(**documents), Database.jdbc(**directory), **names)

    def readings(self, spark: SparkSession) -> DataFrame:
        """Load the readings with an explicit schema. Filters on the result are pushed down to the database."""
        schema = ", ".join(
            f"{name} {data_type}" for name, (_, data_type) in DOCUMENT_FIELDS.items()
        )
        documents = self.documents.read(spark, self.readings_collection, schema)
        return documents.withColumnsRenamed(
            {name: column for name, (column, _) in DOCUMENT_FIELDS.items()}
        )

    def stations(self, spark: SparkSession) -> DataFrame:
        """Read the stations table. It has no line information, so ``line_code`` is null."""
        df = self.directory.read(spark, self.stations_table)
        columns = (
            col(name).cast(data_type).alias(column)
            for name, (column, data_type) in STATION_FIELDS.items()
        )
        return df.select(*columns, lit(None).cast("string").alias("line_code"))

    def publish(self, forecasts: DataFrame, target: Target) -> None:
        """Write forecasts to the collection named after ``target``, using ``forecast_id`` as the document ``_id``."""
        fields = (col(column).alias(name) for name, column in FORECAST_FIELDS.items())
        self.documents.write(target.name, forecasts.select(*fields))
