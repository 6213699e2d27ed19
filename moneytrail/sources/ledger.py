"""Readers and writers for the ledger, the alert list and the account list.

Inputs are selected and cast **by column name**: the column order of a delivery is
not fixed and extra columns are ignored. Parquet and CSV (with a header) are read;
the format follows the path's extension unless given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

TRANSFER_COLUMNS: dict[str, str] = {
    "from_acct": "string",
    "from_acct_type": "string",
    "to_acct": "string",
    "to_acct_type": "string",
    "is_self_txn": "string",
    "txn_amt": "double",
    "txn_date": "int",
    "txn_time": "string",
    "currency_type": "string",
    "channel_type": "string",
}
# Columns the feature jobs cannot do without.
REQUIRED_TRANSFER_COLUMNS = (
    "from_acct",
    "to_acct",
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
)
ALERT_COLUMNS: dict[str, str] = {"acct": "string", "event_date": "int"}
ACCOUNT_COLUMNS: dict[str, str] = {"acct": "string"}


class MissingColumnError(ValueError):
    """The input lacks a column the job needs."""


def load_any(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Everything as text first; the typed cast below happens by name.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def select_by_name(
    df: DataFrame, columns: dict[str, str], required: tuple[str, ...] | None = None
) -> DataFrame:
    """Pick ``columns`` by name and cast them; absent optional columns become null."""
    present = set(df.columns)
    required = tuple(columns) if required is None else required
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"input lacks required column(s): {', '.join(missing)}")
    out = []
    for name, dtype in columns.items():
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def read_transfers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw ledger, one row per posted transfer, typed by column name."""
    return select_by_name(load_any(spark, path, fmt), TRANSFER_COLUMNS, REQUIRED_TRANSFER_COLUMNS)


def read_alerts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The alert list: one row per alert raised on an account."""
    return select_by_name(load_any(spark, path, fmt), ALERT_COLUMNS)


def read_accounts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A list of accounts, e.g. those to be scored."""
    return select_by_name(load_any(spark, path, fmt), ACCOUNT_COLUMNS)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def flatten_currency_maps(df: DataFrame, currencies: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace each per-currency map column by one column per code, for flat formats.

    ``sent_currency_so_far`` becomes ``sent_currency_<code>_so_far`` for every code, in
    the given order; missing entries are 0.
    """
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString().startswith("map<") and "currency" in f.name:
            for code in currencies:
                name = f.name.replace("currency", f"currency_{code}", 1)
                cols.append(F.coalesce(F.try_element_at(F.col(f.name), F.lit(code)), F.lit(0)).alias(name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_flat(spark: SparkSession, path: str, schema: StructType, currencies: Sequence[str]) -> DataFrame:
    """A table of ``schema`` back from the CSV files written after :func:`flatten_currency_maps`.

    Columns go by position, since codes may differ in case only.
    """
    fields: list[StructField] = []
    columns = []

    def take(kind) -> str:
        fields.append(StructField(f"c{len(fields)}", kind))
        return fields[-1].name

    for f in schema.fields:
        if f.dataType.simpleString().startswith("map<") and "currency" in f.name:
            values = [F.col(take(f.dataType.valueType)) for _ in currencies]
            column = F.map_from_arrays(F.array(*map(F.lit, currencies)), F.array(*values)) if values else F.create_map().cast(f.dataType)
        else:
            column = F.col(take(f.dataType))
        columns.append(column.alias(f.name))
    return spark.read.schema(StructType(fields)).option("header", True).csv(path).select(*columns)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    sort_within: list[str] | None = None,
) -> None:
    """Write ``df`` as parallel part files, replacing any earlier output.

    ``sort_within`` orders rows inside each part file; callers that need a global
    order range-partition first (``repartitionByRange``) so files follow each other.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
