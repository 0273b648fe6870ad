"""Schema of the monthly loan-performance feed, and column names shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Type names allowed in a schema document.
DECLARED_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "integer": IntegerType(),
}

# The feed's 32 columns and their declared types, in file order.
FEED_COLUMNS = {
    "loan_sequence_number": "string",
    "monthly_reporting_period": "string",
    "current_actual_upb": "double",
    "current_loan_delinquency_status": "string",
    "loan_age": "integer",
    "remaining_months_to_legal_maturity": "integer",
    "defect_settlement_date": "string",
    "modification_flag": "string",
    "zero_balance_code": "string",
    "zero_balance_effective_date": "string",
    "current_interest_rate": "double",
    "current_deferred_upb": "double",
    "ddlpi": "string",
    "mi_recoveries": "double",
    "net_sale_proceeds": "string",
    "non_mi_recoveries": "double",
    "expenses": "double",
    "legal_costs": "double",
    "maintenance_and_preservation_costs": "double",
    "taxes_and_insurance": "double",
    "miscellaneous_expenses": "double",
    "actual_loss_calculation": "double",
    "modification_cost": "double",
    "step_modification_flag": "string",
    "deferred_payment_plan": "string",
    "estimated_ltv": "double",
    "zero_balance_removal_upb": "double",
    "delinquent_accrued_interest": "double",
    "delinquency_due_to_disaster": "string",
    "borrower_assistance_status_code": "string",
    "current_month_modification_cost": "double",
    "interest_bearing_upb": "double",
}

FEED_SCHEMA = StructType(
    [
        StructField(name, DECLARED_TYPES[type_name])
        for name, type_name in FEED_COLUMNS.items()
    ]
)
TEXT_COLUMNS = [
    name for name, type_name in FEED_COLUMNS.items() if type_name == "string"
]
NUMERIC_COLUMNS = [
    name for name, type_name in FEED_COLUMNS.items() if type_name != "string"
]

# DDL schema of the origination terms CSV files.
TERMS_COLUMNS = (
    "loan_sequence_number string, first_payment_date date, credit_score int, original_upb int, "
    "original_rate double, original_term int, first_time_buyer boolean, area_code string, "
    "servicer_name string"
)

LOAN_ID = "loan_sequence_number"
PERIOD = "monthly_reporting_period"
BALANCE = "current_actual_upb"
RATE = "current_interest_rate"
EXIT_CODE = "zero_balance_code"
RAW_STATUS = "current_loan_delinquency_status"
STATUS = "delinquency_status"

MONTH_PARTITION_COLUMNS = ("reporting_year", "reporting_month")
