"""Calibration values and fixed lists used across the library."""

from __future__ import annotations

# Hours (0-23) in which the warehouse data sees most fraud: lunch, evening, night.
WAREHOUSE_PEAK_HOURS = [12, 13, 18, 19, 20, 21, 22, 23]

# Hours considered ordinary business hours by the synthetic generator.
NORMAL_HOURS = [7, 8, 9, 10, 11, 14, 15, 16, 17]

# Night hours in which the balance-log system sees most fraud.
BALANCE_LOG_PEAK_HOURS = [0, 1, 2, 3, 4, 22, 23]

# Known spellings of the raw export's categorical columns.
TRANSACTION_TYPES = ["send_money", "cash_out", "cash_in", "bill_payment", "merchant_payment"]
CHANNELS = ["USSD", "app", "agent"]
CURRENCIES = ["USD", "ZWG"]
URBAN_RURAL = ["urban", "rural"]

# The balance log's transaction types, exact spelling.
BALANCE_LOG_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Synthetic generator calibration, per transaction type:
# (share of all transactions, fraud rate, fraud amount uniform low/high,
#  legitimate amount law, law parameters, fraud types to choose from).
TYPE_PROFILES = {
    "send_money": dict(share=0.35, fraud_rate=0.03, fraud_amount=(200.0, 999.0),
                       legit=("exponential", 45.0),
                       fraud_types=["wrong_number_scam", "account_takeover"]),
    "cash_out": dict(share=0.25, fraud_rate=0.04, fraud_amount=(300.0, 1500.0),
                     legit=("exponential", 60.0),
                     fraud_types=["sim_swap", "account_takeover", "pin_phishing"]),
    "cash_in": dict(share=0.15, fraud_rate=0.01, fraud_amount=(50.0, 500.0),
                    legit=("exponential", 80.0),
                    fraud_types=["agent_fraud"]),
    "bill_payment": dict(share=0.15, fraud_rate=0.005, fraud_amount=(50.0, 500.0),
                         legit=("uniform", (5.0, 150.0)),
                         fraud_types=["pin_phishing", "account_takeover"]),
    "merchant_payment": dict(share=0.10, fraud_rate=0.008, fraud_amount=(50.0, 500.0),
                             legit=("exponential", 25.0),
                             fraud_types=["account_takeover", "pin_phishing"]),
}

# Generator market shares of the three networks.
NETWORK_SHARES = [("Tengo", 0.7323), ("Nyota", 0.2478), ("Kudu", 0.0199)]

# Generator currency shares.
CURRENCY_SHARES = [("USD", 0.80), ("ZWG", 0.20)]

# Generator channel shares.
CHANNEL_SHARES = [("USSD", 0.55), ("app", 0.30), ("agent", 0.15)]

# Phone number prefixes and their shares; a 7-digit number follows.
PHONE_PREFIXES = [("077", 0.45), ("078", 0.30), ("071", 0.15), ("073", 0.05), ("072", 0.05)]

# Reference number prefix of generated transactions.
REFERENCE_PREFIX = "MTX"

# Device models handed out by the warehouse load.
DEVICE_MODELS = ["Samsung A15", "Tecno Spark", "Infinix Hot", "Samsung A05", "iPhone 11", "Huawei Y9"]

# Warehouse model features, in model order.
WAREHOUSE_ENCODED_COLUMNS = ["currency", "transaction_type", "channel", "network", "urban_rural"]
WAREHOUSE_FEATURES = [
    "amount", "hour", "day_of_week", "month", "kyc_level", "sim_swap_count",
    "location_risk", "is_weekend", "sim_swap_risk",
    "currency_encoded", "transaction_type_encoded", "channel_encoded",
    "network_encoded", "urban_rural_encoded", "device_flagged_encoded",
]

# Balance-log model features, in model order.
BALANCE_LOG_FEATURES = [
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "balance_error_orig", "balance_error_dest", "orig_account_drained",
    "is_large_transaction", "dest_was_empty", "hour", "is_peak_hour", "type_encoded",
]

DEFAULT_SEED = 42
