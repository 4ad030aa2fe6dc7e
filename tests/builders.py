"""Test data builders. All ids, addresses and amounts are synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.jobs.catalog import expand_sql
from tallyline.sources.tables import SCHEMAS, Books, table_path

CUSTOMER, STRANGER = "20000000011", "20000000031"
CREATED_AT = datetime(2024, 1, 10, 23, 30)
NOW = datetime(2024, 2, 1)


def make_delivery(id="1", payer=CUSTOMER, sub_unit="checkout", **overrides) -> dict:
    """Build a delivery record that ingestion accepts, unless `overrides` invalidate it."""
    return {
        "id": id,
        "payer": {"identification": {"number": payer}},
        "transaction_amount": "1500.5",
        "date_created": "2024-01-10T23:30:00.000-04:00",
        "description": "Cuota mensual",
        "metadata": f'{{"cuit_rp":"{CUSTOMER}"}}',
        "operation_type": "regular_payment",
        "status": "approved",
        "status_detail": "accredited",
        "external_reference": None,
        "point_of_interaction": {"business_info": {"sub_unit": sub_unit}},
        "fetched_at": datetime(2024, 1, 10, 23, 40, 0, 123456),
    } | overrides


def body(*deliveries: dict) -> str:
    """Serialize the deliveries as the provider's JSON response body."""
    records = [
        {name: value for name, value in record.items() if name != "fetched_at"}
        | {"metadata": json.loads(record["metadata"] or "null")}
        for record in deliveries
    ]
    return json.dumps({"results": records}, ensure_ascii=False)


def make_page(*deliveries: dict, **overrides) -> dict:
    return {
        "poll_id": 1,
        "page_offset": 0,
        "window_begin": datetime(2024, 1, 1),
        "window_end": NOW,
        "fetched_at": NOW,
        "body": body(*deliveries),
    } | overrides


def make_staged_row(row_id: int, payment_id: str | None, **overrides) -> dict:
    """Build a pending staged row that is reported unless it has a matching ledger entry."""
    return {
        "row_id": row_id,
        "payment_id": payment_id,
        "tax_id": CUSTOMER,
        "amount": Decimal("10.00"),
        "created_at": CREATED_AT,
        "description": "Cuota mensual",
        "metadata": f'{{"cuit_rp": "{CUSTOMER}"}}',
        "operation_type": "regular_payment",
        "status": "approved",
        "ingested_at": CREATED_AT,
        "batch_id": 7,
        "processed": False,
    } | overrides


def make_ledger_entry(ledger_id: int, payment_id: str | None, **overrides) -> dict:
    return {
        "ledger_id": ledger_id,
        "payment_id": payment_id,
        "tax_id": CUSTOMER,
        "amount": Decimal("10.00"),
        "paid_at": CREATED_AT,
        "recorded_at": CREATED_AT,
    } | overrides


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples; `schema` is a source table name or DDL string."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_dataframe(spark: SparkSession, schema: str, rows=()) -> DataFrame:
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def make_default_books() -> dict[str, list]:
    return {
        "ledger": [],
        "clinic_ledger": [],
        "accounts": [(CUSTOMER,)],
        "recipients": [
            (283, "CAJA", "alerts@example.com"),
            (1, "OPERACIONES", "ops@example.com"),
        ],
    }


def books(spark: SparkSession, **tables) -> Books:
    """Build `Books` with empty ledgers, one account and two recipients, overridden by `tables`."""
    return Books(
        **{
            name: make_dataframe(spark, name, rows)
            for name, rows in (make_default_books() | tables).items()
        }
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write every source table to `data_dir` as Parquet; tables not provided are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Query the tables in `data_dir` with DuckDB. The SQL may use the jobs' shared subqueries."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(expand_sql(sql))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) into a Counter for order-independent comparison."""
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)
