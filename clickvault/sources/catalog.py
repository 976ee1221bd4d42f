"""Registering Parquet folders as catalog tables.

Jobs write tables as Parquet folders.  To let SQL users query them by name,
``register_table`` points a catalog table at the folder with a comment and
table properties (for example ``quality = silver``).  An existing table of
that name is re-pointed, never dropped, so no data is ever deleted here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    comment: str,
    properties: dict[str, str],
    partitioned: bool = False,
) -> None:
    """Create or re-point catalog table ``name`` over the Parquet folder ``path``."""
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(path)}")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props}, 'comment' = {_quote(comment)})")
    else:
        spark.sql(
            f"CREATE TABLE {name} USING parquet LOCATION {_quote(path)} "
            f"COMMENT {_quote(comment)} TBLPROPERTIES ({props})"
        )
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
