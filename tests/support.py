"""Test data builders and result comparison helpers. All members, claims and providers are synthetic."""

import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb

from claimwright.claims.vocabulary import OPERATIONS_COLUMNS, OPERATIONS_DDL
from claimwright.operators import groups, ordering
from claimwright.operators.frames import create_small_df


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


@contextmanager
def treating_small_groups_as_hot(spark):
    """Force skew handling for test-sized groups, and disable partition coalescing to keep their slices separate."""
    with (
        patch.object(groups, "MAX_ORDINARY_ROWS", 5),
        patch.object(ordering, "MIN_HOT_ROWS", 0),
        session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
    ):
        yield


def to_multiset(rows) -> Counter:
    """Return a multiset of rows, with datetimes as epoch seconds and floats rounded to nine decimal places."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.timestamp()
        return round(value, 9) if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def values(df, *columns) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_as_strings(df, *columns) -> list[str]:
    """Collect each row as a space-separated string of the given columns (all columns by default)."""
    return [" ".join(map(str, row)) for row in df.select(*columns or ["*"]).collect()]


def sql_result(data_dir, query: str):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(query)


def run_sql(data_dir, query: str) -> tuple[list[str], list[tuple]]:
    result = sql_result(data_dir, query)
    return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, query: str) -> None:
    """Assert that the columns, types (ignoring decimal precision) and rows match the DuckDB query result."""

    def normalize_type(dtype) -> str:
        return re.sub(r"\(\d+,|eger| with time zone", "", str(dtype).lower()).replace(
            "varchar", "string"
        )

    result = sql_result(data_dir, query)
    assert [(name, normalize_type(dtype)) for name, dtype in df.dtypes] == list(
        zip(result.columns, map(normalize_type, result.types))
    )
    actual = to_multiset(df.collect())
    expected = to_multiset(result.fetchall())
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def get_final_plan(df) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the query plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def make_carrier_record(**overrides) -> dict:
    record = {
        "bene_id": "0007",
        "clm_id": "41",
        "line_num": "1",
        "clm_from_dt": "03-Mar-2021",
        "clm_thru_dt": "2021-03-05",
        "clm_pmt_amt": "80.00",
        "org_npi_num": "0900",
        "hcpcs_cd": "Y1",
        "line_nch_pmt_amt": "40.00",
    }
    return record | overrides


def make_string_df(spark, *records: dict):
    names = list(records[0])
    schema = ", ".join(f"{name} string" for name in names)
    return create_small_df(
        spark, [[record[name] for name in names] for record in records], schema
    )


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_raw_files(output_dir: Path, carrier_payment: str = "80.00") -> str:
    """Write three valid claim snapshots and a member enrolment file. By default, the three claims pay 1,067.50 in total."""
    required_header = "BENE_ID|CLM_ID|CLM_FROM_DT|CLM_THRU_DT|CLM_PMT_AMT"
    write_text(
        output_dir / "carrier.csv",
        f"{required_header}|LINE_NUM|ORG_NPI_NUM|LINE_NCH_PMT_AMT",
        f"0007|41|03-Mar-2021|05-Mar-2021|{carrier_payment}|1|0900|30.00",
        f"0007|41|03-Mar-2021|05-Mar-2021|{carrier_payment}|2|0901|50.00",
        f" 0007 |41|03-Mar-2021|05-Mar-2021|{carrier_payment}|2|0901|50.00",
    )
    facility_header = f"{required_header}|CLM_LINE_NUM|PRVDR_NUM"
    write_text(
        output_dir / "inpatient.csv",
        facility_header,
        "0008|41|2021-03-30|2021-04-02|1000|1|55",
    )
    write_text(
        output_dir / "outpatient.csv",
        facility_header,
        "0007|42|2021-04-01|2021-04-01|-12.5|1|",
    )
    write_text(
        output_dir / "beneficiary_2021.csv", "BENE_ID|STATE_CODE", "0007|05", "0008|"
    )
    return str(output_dir)


def make_operation(key: str, **overrides) -> dict:
    """Build a valid operations record for an approved claim, with optional field overrides."""
    defaults = {"string": "X", "date": date(2022, 5, 2), "boolean": False, "int": 7}
    record = {
        name: defaults.get(dtype, Decimal("0.50"))
        for name, dtype in OPERATIONS_COLUMNS.items()
    }
    bene_id = overrides.get("bene_id", "B1")
    identifiers = {
        "claim_key": key,
        "claim_type": "CARRIER",
        "bene_id": bene_id,
        "policy_id": f"POL-{bene_id}",
    }
    outcome = {
        "claim_status": "APPROVED",
        "denial_reason": None,
        "billed_amount": Decimal(100),
    }
    return record | identifiers | outcome | overrides


def make_operations_df(spark, *records: dict):
    return create_small_df(
        spark, [record.values() for record in records], OPERATIONS_DDL
    )


def make_revisions_df(spark, *revisions: tuple[int, int, dict]):
    """Build a revisions DataFrame from (revision ID, day of month, record) tuples."""
    rows = [
        (revision_id, datetime(2024, 3, day), *record.values())
        for revision_id, day, record in revisions
    ]
    return create_small_df(
        spark, rows, f"revision_id bigint, revised_at timestamp, {OPERATIONS_DDL}"
    )
