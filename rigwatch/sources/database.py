"""JDBC access to a relational warehouse such as Postgres or Snowflake."""

import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession

from rigwatch.session import configured
from rigwatch.workspace import new_folder_path, make_unique_name

URL_SETTING = "spark.rigwatch.database.url"
CONNECTIONS_SETTING = "spark.rigwatch.database.connections"

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds credentials and any other Spark JDBC options.

    Schema and table names are quoted to preserve case, as Spark does for column names.
    ``max_connections`` is also the number of tasks that write or read a table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session, or None if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        max_connections = int(
            spark.conf.get(CONNECTIONS_SETTING, str(cls.max_connections))
        )
        return cls(spark, url, max_connections=max_connections) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Apache Derby database. It needs no server, but is visible only to the process that opens it."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"executors cannot reach an embedded database; set {URL_SETTING} to a shared one"
            )
        return cls(
            spark,
            f"jdbc:derby:{urlparse(new_folder_path(spark, 'database')).path};create=true",
        )

    def replace_table(self, schema: str, table: str, df: DataFrame) -> int:
        """Overwrite a table with ``df``, creating the table and schema if needed, and return the loaded row count.

        Executors write to a staging table, which is then swapped in within a single transaction. Readers
        never see a partial load, and a failed load leaves the existing data intact. If an executor is lost
        just after committing, the task retry writes duplicates; a row count check detects this and the
        load is retried.
        """
        self._in_catalog("CREATE SCHEMA IF NOT EXISTS {}", schema)
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self.max_connections),
            **self.properties,
        }
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = make_unique_name(table)
            try:
                df.write.jdbc(
                    self.url, _qualified_name(schema, staging_table), properties=options
                )
                if (
                    loaded_count := self.count_rows(schema, staging_table)
                ) == expected_count:
                    self._swap_in(schema, table, staging_table, df.columns)
                    return loaded_count
            finally:
                if staging_table in self.tables(schema):
                    self._transact(
                        f"DROP TABLE {_qualified_name(schema, staging_table)}"
                    )
        raise RuntimeError(
            f"the database took {loaded_count} rows instead of {expected_count}"
        )

    def tables(self, schema: str) -> set[str]:
        """Return the names of the tables in a schema."""
        return {row.tableName for row in self._in_catalog("SHOW TABLES IN {}", schema)}

    def count_rows(self, schema: str, table: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        return int(
            self._read(
                f"(SELECT COUNT(*) AS row_total FROM {_qualified_name(schema, table)}) counted"
            ).first()[0]
        )

    def read_table(
        self, schema: str, table: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table. ``predicates`` are SQL conditions that partition the read, with one task per predicate."""
        return self._read(_qualified_name(schema, table), predicates)

    def _swap_in(
        self, schema: str, table: str, staging_table: str, columns: Sequence[str]
    ) -> None:
        """Promote the staging table. An existing target is reloaded, not dropped, to keep its grants and dependent views."""
        target = _qualified_name(schema, table)
        source = _qualified_name(schema, staging_table)
        column_list = ", ".join(map(_qualified_name, columns))
        if table in self.tables(schema):
            self._transact(
                f"DELETE FROM {target}",
                f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}",
            )
        elif self.url.startswith("jdbc:derby:"):
            # The rename statement that Spark generates for Derby does not preserve the table name's case.
            self._transact(f"RENAME TABLE {source} TO {_qualified_name(table)}")
        else:
            self._in_catalog(
                f"ALTER TABLE {{}}.`{staging_table}` RENAME TO `{schema}`.`{table}`",
                schema,
            )

    def _transact(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _in_catalog(self, statement: str, schema: str) -> list[Row]:
        """Run Spark SQL through a JDBC catalog, which handles the database's dialect. ``{}`` is the schema placeholder."""
        catalog = make_unique_name("database")
        prefix = f"spark.sql.catalog.{catalog}"
        options = {
            f"{prefix}.{name}": value
            for name, value in {"url": self.url, **self.properties}.items()
        }
        with configured(self.spark, {prefix: _JDBC_CATALOG, **options}):
            return self.spark.sql(statement.format(f"{catalog}.`{schema}`")).collect()

    def _read(self, relation: str, predicates: Sequence[str] = ()) -> DataFrame:
        options = {"fetchsize": _JDBC_BATCH_SIZE, **self.properties}
        return self.spark.read.jdbc(
            self.url, relation, predicates=list(predicates) or None, properties=options
        )


def _qualified_name(*names: str) -> str:
    return ".".join('"' + name.replace('"', '""') + '"' for name in names)
