"""Test data builders. All loans, pages, archives and malformed values here are synthetic."""

import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.layout import FEED_COLUMNS, FEED_SCHEMA, LOAN_ID, PERIOD
from loanlake.operators.loan_rules import curate
from loanlake.profiles import SourceProfile

RUN_TIME = datetime(2025, 1, 1)
PROFILE = SourceProfile("alder", FEED_SCHEMA)

RECORDS_SCHEMA = pa.schema(
    [
        ("record_id", pa.int64()),
        ("file_name", pa.string()),
        ("received_at", pa.timestamp("us")),
        *to_arrow_schema(FEED_SCHEMA),
    ]
)
_COLUMN_ALIASES = {
    "upb": "current_actual_upb",
    "status": "current_loan_delinquency_status",
    "code": "zero_balance_code",
    "rate": "current_interest_rate",
}


def make_df(spark, schema, *rows):
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def _make_record_values(loan, period, overrides):
    column_values = {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }
    return {LOAN_ID: loan, PERIOD: period, **column_values}


def line(loan, period, **overrides):
    values = _make_record_values(loan, period, overrides)
    return "|".join(str(values.get(name, "")) for name in FEED_COLUMNS)


def text(*lines):
    return "".join(f"{row}\n" for row in lines).encode()


def record(record_id, loan, period, **overrides):
    """Build a raw record. By default, received_at advances by one day per record ID."""
    received_at = datetime(2020, 1, 1) + timedelta(days=record_id)
    metadata = {
        "record_id": record_id,
        "file_name": "loans_2020Q1.parquet",
        "received_at": received_at,
    }
    return {**metadata, **_make_record_values(loan, period, overrides)}


def raw_records(spark, records):
    schema = (
        "record_id bigint, file_name string, received_at timestamp_ntz, "
        + FEED_SCHEMA.toDDL()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), RECORDS_SCHEMA), schema
    )


def make_curated_df(spark, *records):
    return curate(raw_records(spark, records), RUN_TIME)


def write_records(directory, records):
    """Write the records to loan_performance.parquet and return the directory path."""
    Path(directory).mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, RECORDS_SCHEMA),
        f"{directory}/loan_performance.parquet",
    )
    return str(directory)


def make_zip(*entries):
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def archives(spark, *contents):
    return make_df(
        spark, "archive_id bigint, zip_bytes binary", *enumerate(contents, start=1)
    )


def create_files(directory, files):
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def read_files(directory):
    file_paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in file_paths}


def make_dirty_records(seed, n_loans=60):
    """Generate short loan histories with many ties, gaps, nulls, invalid values and duplicates."""
    rng = random.Random(seed)
    choice = rng.choice
    loans = [None, "", " L1", "l1", "É2", "😀0", *(f"L{i}" for i in range(n_loans))]
    file_names = [
        "loans_2003Q3.parquet",
        "loans_2010Q1.parquet",
        "loans_2024Q1.parquet",
        "other",
    ]

    def random_amount():
        return choice(
            [None, 0.0, -12.5, 0.125, 100.0, 100.0, rng.randrange(10**7) / 100]
        )

    def make_dirty_period(month_index):
        valid = f"{month_index // 12}{month_index % 12 + 1:02d}"
        return choice(
            [valid] * 20 + [None, "", "202113", "20217", f" {valid}", f"{valid}\n"]
        )

    records = []
    for loan in loans:
        start_month = choice([2003, 2009, 2011, 2014, 2019]) * 12 + rng.randrange(12)
        for age in rng.choices(range(30), k=rng.randrange(1, 60)):
            received_month = start_month + age + choice([-1, 1, 1, 1, 2, 40])
            values = {
                name: random_amount()
                for name, dtype in FEED_COLUMNS.items()
                if dtype == "double"
            }
            values.update(
                file_name=choice(file_names),
                received_at=datetime(
                    received_month // 12,
                    received_month % 12 + 1,
                    choice([1, 8]),
                    choice([0, 2]),
                ),
                status=choice(
                    [*"0000112234", None, "RA", "12", "-1", " 1 ", "1.5", "1e2", "XX"]
                ),
                code=choice(
                    [None] * 70 + ["01", "01", "02", "03", "09", "15", "1", ""]
                ),
                rate=choice([None, 0.0, 3.125, 3.125, 3.625, 4.0, 6.5]),
                loan_age=choice([age, age, age, None, 2**31 - 1, -(2**31)]),
                remaining_months_to_legal_maturity=choice(
                    [None, 0, 1, 2, 24, 600, 601]
                ),
                ddlpi=make_dirty_period(start_month + age - choice([-1, 0, 3, 7, 8])),
                zero_balance_effective_date=make_dirty_period(start_month + age),
                defect_settlement_date=choice([None, "n/a", "201001"]),
                net_sale_proceeds=choice(
                    [None, "U", "C", "u", "1,0", " 7.25", "-3", "1e2", "NaN"]
                ),
                modification_flag=choice([None] * 8 + ["Y", "P", "y"]),
                borrower_assistance_status_code=choice([None] * 4 + [*"FFRT", "note"]),
                delinquency_due_to_disaster=choice([None, "Y", "N"]),
                estimated_ltv=choice([None, 60.0, 60.5, 80.0, 100.0, 101.0, 999.0]),
            )
            raw_record = record(
                len(records), loan, make_dirty_period(start_month + age), **values
            )
            records += [raw_record] * choice([1] * 9 + [3])
    rng.shuffle(records)
    return records
