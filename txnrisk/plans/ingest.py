"""Ingest, export and profiling jobs over the raw export and the balance log.

Jobs that write take an ``output_dir``; by default they write under the
shared folder of ``txnrisk.sources.storage``.  Each run is published as a
whole (see ``storage.publish``), so a rerun replaces the previous output
and a stopped run leaves nothing visible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators import ingest
from txnrisk.sources import deliveries, export, schemas, storage
from txnrisk.sources.tables import ALL_TABLES, DELIVERED_TABLES, read_table, table_path


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir or f"{storage.shared_dir(spark)}/{job}"


def _vocabulary(spark: SparkSession, tables_dir: str) -> dict[str, dict[str, str]]:
    return ingest.vocabulary(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "locations"))


def clean_raw_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = export.read_raw_transactions(spark, table_path(tables_dir, "raw_transactions"))
    return ingest.clean_raw(raw, _vocabulary(spark, tables_dir))


def ingest_raw_transactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean table and quarantine of the raw export; returns the clean rows as written."""
    root = _out(spark, output_dir, "ingest_raw_transactions")
    clean, quarantine = clean_raw_rows(spark, tables_dir)
    storage.publish(spark, root, {"clean": clean, "quarantine": quarantine})
    return storage.read_published(spark, root, "clean")


def ingest_balance_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed balance log and its quarantine; returns the kept rows as written."""
    root = _out(spark, output_dir, "ingest_balance_log")
    log = export.read_balance_log(spark, table_path(tables_dir, "balance_log"))
    kept, quarantine = ingest.split_balance_log(log)
    storage.publish(spark, root, {"kept": kept, "quarantine": quarantine})
    return storage.read_published(spark, root, "kept")


def ingest_transactions_csv(spark: SparkSession, files: str, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean table of the raw transactions in the CSV files below ``files``; returns the clean rows as written.

    Damaged lines are written to ``damaged`` with their text and a reason,
    invalid and conflicting rows to ``quarantine``.  ``tables_dir`` has the
    accounts and locations whose spellings the rows take.
    """
    root = _out(spark, output_dir, "ingest_transactions_csv")
    rows, damaged = deliveries.read_deliveries(spark, files, schemas.RAW_TRANSACTIONS, ("transaction_index",))
    clean, quarantine = ingest.clean_raw(rows, _vocabulary(spark, tables_dir))
    storage.publish(spark, root, {"clean": clean, "quarantine": quarantine, "damaged": damaged})
    return storage.read_published(spark, root, "clean")


def ingest_balance_log_csv(spark: SparkSession, files: str, output_dir: str | None = None) -> DataFrame:
    """Typed balance log of the CSV files below ``files``; returns the kept rows as written, repeated ones too.

    Damaged lines are written to ``damaged`` with their text and a reason,
    rows that lack a needed value to ``quarantine``.
    """
    root = _out(spark, output_dir, "ingest_balance_log_csv")
    rows, damaged = deliveries.read_deliveries(spark, files, schemas.BALANCE_LOG)
    kept, quarantine = ingest.split_balance_log(rows)
    storage.publish(spark, root, {"kept": kept, "quarantine": quarantine, "damaged": damaged})
    return storage.read_published(spark, root, "kept")


def export_transactions_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw export as CSV with a header; return the folder read back."""
    root = _out(spark, output_dir, "export_transactions_csv")
    raw = export.read_raw_transactions(spark, table_path(tables_dir, "raw_transactions"))
    path = f"{root}/run={storage.new_run_id()}"
    export.write_csv(raw, path)
    return export.read_csv(spark, path, schemas.RAW_TRANSACTIONS)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and column names, in schema order, of each input table."""
    parts = []
    for name in ALL_TABLES:
        df = read_table(spark, tables_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_text(column: str, kind: str) -> Column:
    """Numbers with a fraction get two decimals, times whole seconds; other values are written plainly."""
    value = F.col(column)
    if kind in ("double", "float") or kind.startswith("decimal"):
        return F.coalesce(value.try_cast("decimal(38, 2)").cast("string"), value.cast("string"))
    return F.substring(value.cast("string"), 1, 19) if kind.startswith("timestamp") else value.cast("string")


def profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and first two values of each column of each input table.

    The first rows are the smallest by all columns in order, nulls first.
    """
    counts, firsts = [], []
    for name in DELIVERED_TABLES:
        df = read_table(spark, tables_dir, name)
        nulls = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                                   F.count_if(F.col(c).isNull()).alias("null_count")) for i, c in enumerate(df.columns, 1)))
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("columns"))
                      .select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")))
        # Two rows, still in order: each value carries its row's number.
        top = df.orderBy(*df.columns).limit(2).withColumn("_row", F.row_number().over(Window.orderBy(*df.columns)))
        firsts.append(top.select(F.lit(name).alias("table_name"), F.col("_row").alias("row"), F.inline(F.array(*(
            F.struct(F.lit(c).alias("column_name"), _as_text(c, kind).alias("value")) for c, kind in df.dtypes)))))
    first = (reduce(DataFrame.unionByName, firsts).groupBy("table_name", "column_name")
             .agg(F.sort_array(F.collect_list(F.struct("row", "value"))).getField("value").alias("first_values")))
    return (reduce(DataFrame.unionByName, counts).join(first, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "position", "row_count", "null_count",
                    F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values")))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes occurring in two or more raw rows, with row and distinct-version counts.

    Rows are first counted per distinct full row (combined map-side, so
    repeats shrink before the shuffle), then per index.
    """
    raw = export.read_raw_transactions(spark, table_path(tables_dir, "raw_transactions"))
    per_version = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy("transaction_index")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("row_count") >= 2)
            .orderBy("transaction_index"))


# --------------------------------------------------------------------- SQL

_RAW_TEXT = ["transaction_type", "network", "currency", "province", "urban_rural", "channel",
             "sender_phone", "receiver_phone", "fraud_type", "reference_number"]


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _known_sql(c: str, known: str) -> str:
    return (f"coalesce((SELECT min(k) FROM ({known}) kk(k) WHERE lower(k) = lower({_trim(c)})), "
            f"{_trim(c)}) AS {c}")


TYPES_VALUES = "VALUES ('send_money'), ('cash_out'), ('cash_in'), ('bill_payment'), ('merchant_payment')"
CHANNELS_VALUES = "VALUES ('USSD'), ('app'), ('agent')"
_CURRENCIES = "VALUES ('USD'), ('ZWG')"
_URBAN = "VALUES ('urban'), ('rural')"
_NETWORKS = "SELECT DISTINCT network FROM accounts"
_PROVINCES = "SELECT DISTINCT province FROM locations"

NORMALISED_RAW_SQL = f"""
SELECT transaction_index,
       {_known_sql('transaction_type', TYPES_VALUES)},
       {_known_sql('network', _NETWORKS)},
       {_known_sql('currency', _CURRENCIES)},
       amount, timestamp,
       {_known_sql('province', _PROVINCES)},
       {_known_sql('urban_rural', _URBAN)},
       {_known_sql('channel', CHANNELS_VALUES)},
       {_trim('sender_phone')} AS sender_phone, {_trim('receiver_phone')} AS receiver_phone,
       is_fraud, {_trim('fraud_type')} AS fraud_type, {_trim('reference_number')} AS reference_number
FROM raw_transactions
"""

_COLS = ("transaction_index, transaction_type, network, currency, amount, timestamp, province, "
         "urban_rural, channel, sender_phone, receiver_phone, is_fraud, fraud_type, reference_number")

INGEST_RAW_TRANSACTIONS_SQL = f"""
WITH n AS ({NORMALISED_RAW_SQL}),
v AS (SELECT DISTINCT * FROM n
      WHERE transaction_type IN ({TYPES_VALUES}) AND channel IN ({CHANNELS_VALUES})
        AND amount IS NOT NULL AND amount >= 0 AND timestamp IS NOT NULL AND is_fraud IS NOT NULL),
k AS (SELECT transaction_index FROM v GROUP BY transaction_index HAVING count(*) = 1)
SELECT {_COLS} FROM v WHERE transaction_index IN (SELECT transaction_index FROM k)
"""

INGEST_BALANCE_LOG_SQL = """
SELECT step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
       newbalanceDest, isFraud, isFlaggedFraud
FROM balance_log
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL
  AND newbalanceOrig IS NOT NULL AND oldbalanceDest IS NOT NULL AND newbalanceDest IS NOT NULL
  AND isFraud IS NOT NULL AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
"""

EXPORT_TRANSACTIONS_CSV_SQL = f"SELECT {_COLS} FROM raw_transactions"

DUPLICATE_RAW_ROWS_SQL = """
WITH v AS (SELECT transaction_index, count(*) AS n FROM raw_transactions
           GROUP BY ALL_COLUMNS)
SELECT transaction_index, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY transaction_index HAVING sum(n) >= 2 ORDER BY transaction_index
""".replace("ALL_COLUMNS", _COLS)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS row_count,
        (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}')
          AS column_count,
        (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
          WHERE table_name = '{t}') AS column_names"""
    for t in ALL_TABLES)
