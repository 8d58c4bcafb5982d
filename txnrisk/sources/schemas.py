"""Explicit schemas of the export files."""

from pyspark.sql import types as T

RAW_TRANSACTIONS = T.StructType([
    T.StructField("transaction_index", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("province", T.StringType()),
    T.StructField("urban_rural", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sender_phone", T.StringType()),
    T.StructField("receiver_phone", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("reference_number", T.StringType()),
])

BALANCE_LOG = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
])

BALANCE_LOG_NEEDED = ["step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
                      "oldbalanceDest", "newbalanceDest", "isFraud"]
