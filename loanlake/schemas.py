"""Column layouts of the feeds and of the bronze, silver and gold tables.

The feed column order is the file order of the landed CSV files; a declared
CSV schema binds by position, so these lists are also the read schemas.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Lineage columns every landed line carries: the file it came from and that
# file's modification time.
INPUT_FILE = "input_file"
FILE_MODIFIED = "file_modified"

CUSTOMER_FEED = ["customerId", "firstName", "lastName", "phone", "email", "gender", "address", "is_active"]
DRIVER_FEED = ["date", "customerId", "monthly_salary", "health_score", "current_debt", "category"]
LOAN_FEED = ["date", "customerId", "paymentPeriod", "loanAmount", "currencyType", "evaluationChannel", "interest_rate"]

# Loans of the second lending system: a loan id, then the loan feed's columns.
LOAN_REGISTER_FEED = ["loan_id", *LOAN_FEED]

FEED_COLUMNS = {
    "customer_feed": CUSTOMER_FEED,
    "driver_feed": DRIVER_FEED,
    "loan_feed": LOAN_FEED,
}

# Load bookmark process names, one per feed.
CUSTOMER_PROCESS = "ingestion_customer"
DRIVER_PROCESS = "customer_driver"
LOAN_PROCESS = "ingestion_transaction"
FEED_PROCESS = {
    "customer_feed": CUSTOMER_PROCESS,
    "driver_feed": DRIVER_PROCESS,
    "loan_feed": LOAN_PROCESS,
}

# Bronze: the feed columns, typed, plus the source path.  Bronze tables also
# store the file time (FileModified) so later layers can order versions.
BRONZE_CUSTOMER = CUSTOMER_FEED + ["InputFile"]
BRONZE_DRIVER = ["date", "customerId", "monthly_salary", "health_score", "current_debt", "category", "InputFile"]
BRONZE_LOAN = ["date", "customerId", "paymentPeriod", "loanAmount", "currencyType", "evaluationChannel",
               "interest_rate", "InputFile"]
FILE_TIME = "FileModified"

SILVER_CUSTOMER = ["customer_id", "first_name", "last_name", "phone_number", "email", "gender",
                   "customer_address", "active_status", "InputFile"]
SILVER_DRIVER = ["date", "customer_id", "monthly_salary", "health_score", "current_debt", "category",
                 "InputFile", "flag"]
SILVER_LOAN = ["date", "customer_id", "payment_period", "loan_amount", "currency_type", "evaluation_channel",
               "interest_rate", "InputFile"]

# Customer feed column -> silver column.
CUSTOMER_RENAMES = {
    "firstName": "first_name",
    "lastName": "last_name",
    "phone": "phone_number",
    "email": "email",
    "gender": "gender",
    "address": "customer_address",
    "is_active": "active_status",
}

RISK_COLUMNS = ["monthly_salary", "health_score", "current_debt", "category", "flag"]
LOAN_DETAIL = ["date", "customer_id", "payment_period", "loan_amount", "currency_type", "evaluation_channel",
               "interest_rate"] + RISK_COLUMNS

FEATURE_KEYS = ["date", "payment_period", "currency_type", "evaluation_channel", "category"]
FEATURE_MEASURES = ["Total_loan_amount", "Avg_loan_amount", "Total_current_debt", "Avg_interest_rate",
                    "Max_interest_rate", "Min_interest_rate", "Avg_health_score", "Avg_monthly_salary"]
FEATURES = FEATURE_KEYS + FEATURE_MEASURES


def text_schema(columns: list[str]) -> StructType:
    """All-text schema for reading a landed CSV feed."""
    return StructType([StructField(c, StringType(), True) for c in columns])
