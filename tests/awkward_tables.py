"""Generate small synthetic tables with many edge cases. Many values are intentionally invalid."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from claimwright.claims.vocabulary import OPERATIONS_COLUMNS
from claimwright.queries.common_sql import SOURCE_COLUMNS

BLANKS = [
    None,
    "",
    " ",
    "   ",
    "\t",
    "\xa0",
    "NULL",
    "null",
    " NULL ",
    "nA",
    "N/A",
    "None",
    "NONE",
    "\tNA",
]
EDGE_CASE_TEXTS = [
    "a|b",
    '"',
    '"q"',
    'say ""x""',
    "a\\b",
    '\\"',
    "#1",
    "x\ny",
    "x\r\ny",
    "é",
    "再",
    "🩺",
    "ｚ",
    "a:b",
    "k,l",
]
EDGE_CASE_DATES = [
    "31-Feb-2021",
    "2021-02-30",
    "1-Jan-2021",
    "2021-1-2",
    "20210102",
    "17-Okt-2020",
    "2021-03-04 00:00:00",
    "2021-03-04\t",
    "2021-03-04\n",
    "2021-03",
    "0000-01-01",
    "29-feb-2020",
    "01-June-2021",
    "2031-01-01",
]
EDGE_CASE_AMOUNTS = [
    "1.234",
    "1.235",
    "-0.005",
    "-0.001",
    ".5",
    "5.",
    "-.5",
    "1e3",
    "-1E-2",
    "$5",
    "1,000.00",
    "NaN",
    "４２",
    "-0.00",
    "+7",
    "007.1",
    "5\t",
    "5\n",
    "10000000000000000",
    "99999999999999.99",
    "--1",
    "1.2.3",
    ".",
    "e3",
]
EDGE_CASE_LINE_NUMBERS = [
    "0",
    "-1",
    "+2",
    "002",
    "1.0",
    "A",
    "2147483647",
    "2147483648",
    "1\t",
    "１",
]
STATUSES = [
    "APPROVED",
    "PARTIALLY_APPROVED",
    "REJECTED",
    "PENDING",
    "MANUAL_REVIEW",
    "approved",
    "",
    "ON HOLD ",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(8,4)": pa.decimal128(8, 4),
}
_MEMBER_IDS = ["01", "001", "1", "b", "B", "é", "再", "🩺", "ｚ"]
_KEY_PREFIXES = ["CARRIER", "INPATIENT", "ｚ", "🩺", ' a,"\n']
_CODES = ["10", "010", "11", "x", "X", "a:b", "🩺", "ｚ"]


def write_edge_case_tables(
    output_dir: Path, seed: int = 5, sound_amounts: bool = False
) -> None:
    rng = Random(seed)

    def write_table(name: str, types: dict[str, str], rows: list[dict]) -> None:
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )

    def write_records(name: str, records: list[dict]) -> None:
        ids = sorted(rng.sample(range(-(2**40), 2**40), len(records)))
        rows = [
            record | {"record_id": record_id} for record, record_id in zip(records, ids)
        ]
        write_table(
            name, {"record_id": "bigint"} | dict.fromkeys(records[0], "string"), rows
        )

    for name in ("carrier_lines", "inpatient_lines"):
        write_records(
            name, _generate_claim_lines(rng, SOURCE_COLUMNS[name], range(130))
        )
    outpatient = _generate_claim_lines(
        rng, SOURCE_COLUMNS["outpatient_lines"], range(130)
    )
    write_records("outpatient_lines", outpatient)
    write_records("outpatient_next", _generate_next_snapshot(rng, outpatient))
    write_records("beneficiary_years", [_generate_enrolment(rng) for _ in range(40)])

    file_types = {
        "file_id": "bigint",
        "feed_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp",
    }
    write_table(
        "delivered_files",
        file_types | {"content": "string"},
        [_generate_file_record(rng, n) for n in range(160)],
    )

    intake = [_generate_intake_claim(rng, index) for index in range(300)]
    write_table(
        "claim_intake", {name: _infer_intake_type(name) for name in intake[0]}, intake
    )
    operations = [_generate_operation(rng, index) for index in range(240)]
    write_table(
        "claim_operations",
        OPERATIONS_COLUMNS,
        (
            list(map(_with_descending_amounts, operations))
            if sound_amounts
            else operations
        ),
    )
    revisions = [_generate_revision(rng, index) for index in range(160)]
    audit_types = {"revision_id": "bigint", "revised_at": "timestamp"}
    write_table(
        "operations_revisions",
        audit_types | OPERATIONS_COLUMNS,
        revisions + rng.sample(revisions, 30),
    )

    plan_types = {"plan_id": "string", "plan_name": "string", "coverage_tier": "string"}
    plan_types |= {"deductible_rate": "decimal(8,4)", "copay_rate": "decimal(8,4)"}
    plans = [
        ("A", "a, b", "1", Decimal("0.085"), Decimal("0.15")),
        ("B", "", "2", Decimal("1.2"), Decimal("0.5")),
    ]
    write_table(
        "benefit_plans", plan_types, [dict(zip(plan_types, plan)) for plan in plans]
    )
    reason = {
        "denial_reason": "OTHER",
        "denial_description": 'said "no"',
        "business_owner": "Desk",
    }
    write_table("denial_reasons", dict.fromkeys(reason, "string"), [reason])

    findings = [_generate_finding(rng, n) for n in range(700)]
    audit_types = {"finding_id": "bigint", "examined_at": "timestamp"}
    write_table(
        "examiner_findings",
        {name: _infer_intake_type(name) for name in findings[0]} | audit_types,
        findings,
    )


def _generate_claim_lines(
    rng: Random, columns: list[str], claim_ids: range
) -> list[dict]:
    records = []
    for claim_id in claim_ids:
        start_date = date(2020, 11, 1) + timedelta(rng.randrange(120))
        header = {
            "clm_id": str(claim_id),
            "bene_id": rng.choice(_MEMBER_IDS),
            "clm_from_dt": start_date,
            "clm_thru_dt": start_date + timedelta(rng.choice([0, 0, 1, 2, 9])),
            **{
                name: str(_random_amount(rng) - 2)
                for name in columns
                if "clm_" in name and name.endswith("amt")
            },
        }
        for line_number in rng.sample(
            range(1, 99), 40 if claim_id % 64 == 0 else rng.randint(1, 4)
        ):
            record = {
                name: _generate_field_value(rng, name, header, line_number)
                for name in columns
            }
            if claim_id % 64 and rng.random() < 0.3:
                name = rng.choice(
                    [
                        name
                        for name in columns
                        if _get_edge_case_values(name) is not EDGE_CASE_TEXTS
                        or "_id" in name
                    ]
                )
                record[name] = rng.choice(_get_edge_case_values(name) + BLANKS[:8])
            records.append(record)
            if rng.random() < 0.2:
                records.append(
                    {name: text and f" {text}  " for name, text in record.items()}
                )
            if claim_id % 64 and rng.random() < 0.1:
                records.append(
                    record | {"rmrk_txt": rng.choice(BLANKS + EDGE_CASE_TEXTS)}
                )
    return records


def _generate_field_value(
    rng: Random, name: str, header: dict, line_number: int
) -> str | None:
    if name.endswith("line_num"):
        return str(line_number)
    if isinstance(header.get(name), date):
        return rng.choice([str.upper, str])(
            header[name].strftime(rng.choice(["%d-%b-%Y", "%Y-%m-%d"]))
        )
    if name in ("clm_id", "bene_id", "clm_pmt_amt"):
        return header[name]
    if name.endswith("amt"):
        return rng.choice([None, header.get(name) or str(_random_amount(rng))])
    return rng.choice(
        BLANKS + BLANKS[:4] * 3 + (EDGE_CASE_TEXTS if name == "rmrk_txt" else _CODES)
    )


def _get_edge_case_values(name: str) -> list[str]:
    if name.endswith("line_num"):
        return EDGE_CASE_LINE_NUMBERS
    if name in ("clm_from_dt", "clm_thru_dt"):
        return EDGE_CASE_DATES
    return EDGE_CASE_AMOUNTS if name.endswith("amt") else EDGE_CASE_TEXTS


def _generate_next_snapshot(rng: Random, records: list[dict]) -> list[dict]:
    retained = [record for record in records if rng.random() < 0.9]
    updated = [
        record | {"hcpcs_cd": "new"} if rng.random() < 0.1 else record
        for record in retained
    ]
    inserted = _generate_claim_lines(rng, list(records[0]), range(130, 140))
    return [
        record | {"clm_adjust_rsn_cd": rng.choice([None] * 12 + ["na", "R"])}
        for record in updated + inserted
    ]


def _generate_enrolment(rng: Random) -> dict:
    files = [
        "beneficiary_2019.csv",
        "beneficiary_2021.csv",
        "_late 20213/b.csv",
        "beneficiary_extra.csv",
        "NA",
    ]
    return dict.fromkeys(SOURCE_COLUMNS["beneficiary_years"]) | {
        "source_file": rng.choice(files),
        "bene_id": rng.choice(
            _MEMBER_IDS * 2 + ["\xa001\t", "NONE", " None", None, ""]
        ),
        "state_code": rng.choice(["05", " 05", "UNKNOWN", "NONE", "None", None]),
        "bene_hi_cvrage_tot_mons": rng.choice(
            ["12", "012", "0", "7 ", "13", "+3", "1.0", "9" * 20, None]
        ),
    }


def _generate_file_record(rng: Random, index: int) -> dict:
    file_name = rng.choice(
        ["carrier.csv"] * 12 + ["inpatient.csv"] * 3 + ["Carrier.CSV"]
    )
    header = ["BENE_ID", "CLM_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT"]
    header += ["LINE_NUM" if file_name == "carrier.csv" else "CLM_LINE_NUM"]
    optional_columns = ["HCPCS_CD", "RMRK_TXT", "A_1", "A1", "Z"]
    header += [
        column
        for position, column in enumerate(optional_columns)
        if rng.random() < index / 100 - position / 5
    ]
    rng.shuffle(header)
    if rng.random() < 0.12:
        header[0] = rng.choice([header[1], "1ST", "", "PAYÉ", "OTHER", "A\rB"])
    values_by_column = {
        "CLM_ID": ["1", "1", '"1"', "2", ""],
        "CLM_PMT_AMT": ["5", "5", ""],
    }
    default_values = [
        "",
        '""',
        "x",
        " x",
        '"a|b"',
        'a"b',
        '"a"b"',
        '"a" ',
        "NULL",
        "🩺",
        "a\rb",
        '"|"',
    ]

    def generate_row() -> str:
        values = [
            rng.choice(
                ["1"]
                if "LINE" in column
                else values_by_column.get(column, default_values)
            )
            for column in header
        ]
        return "|".join(values + rng.choice([[]] * 60 + [[""], ['"']]))

    raw_header = [
        rng.choice([column, column.lower(), f" {column}\xa0", f'"{column}"'])
        for column in header
    ]
    lines = ["|".join(raw_header), *(generate_row() for _ in range(rng.randint(0, 6)))]
    content = "".join(
        line + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]) for line in lines
    )
    prefix = rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"])
    return {
        "file_id": rng.randrange(1000) * 1000 + index,
        "feed_id": rng.choice([1, 1, 1, 2]),
        "file_name": file_name,
        "modified_at": datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=index // 4),
        "content": prefix
        + rng.choice([content] * 8 + [content.rstrip("\r\n")] * 3 + [""]),
    }


def _infer_intake_type(name: str) -> str:
    types_by_suffix = {
        "date": "date",
        "amount": "decimal(18,2)",
        "flag": "boolean",
        "indicator": "boolean",
        "days": "int",
    }
    types_by_suffix |= dict.fromkeys(["key", "id", "type"], "string")
    return types_by_suffix.get(name.rsplit("_", 1)[1], "decimal(8,4)")


def _generate_intake_claim(rng: Random, claim_id: int) -> dict:
    claim_type = (
        rng.choice(["CARRIER", "CARRIER", "INPATIENT", "OUTPATIENT", "carrier"])
        if claim_id
        else "LONE"
    )
    common_flags = [
        "policy_active_flag",
        "treatment_covered_flag",
        "documents_complete_flag",
        "payment_released_flag",
    ]
    rare_flags = ["waiting_period_flag", "duplicate_indicator", "hold_flag"]
    balanced_flags = ["preauth_required_flag", "preauth_chased_flag", "partial_flag"]
    factor_columns = "payment_markup default_factor eligibility_ratio adjustment_ratio settlement_ratio leakage_factor"
    delay_columns = [
        "submission_delay_days",
        "decision_delay_days",
        "payment_delay_days",
    ]
    amount_columns = [
        "claim_payment_amount",
        "claim_total_charge_amount",
        "line_submitted_charge_amount",
    ]
    return {
        "claim_key": f"{claim_type}-{claim_id}",
        "claim_id": str(claim_id),
        "claim_type": claim_type,
        "plan_id": rng.choice("AABa"),
        "adjuster_id": "J",
        **{
            name: rng.choice([None, "", "1"])
            for name in ("bene_id", "primary_provider_id")
        },
        **{
            f"claim_{bound}_date": rng.choice(
                [None, _random_date(rng), _random_date(rng)]
            )
            for bound in ("from", "thru")
        },
        **{
            name: rng.choice([None, None, _random_amount(rng), _random_amount(rng) - 2])
            for name in amount_columns
        },
        "provider_risk_score": Decimal(rng.choice(["0.1"] * 6 + ["0.9699", "0.97"])),
        "preauth_score": Decimal(
            rng.choice(["0.1", "0.1", "0.8599", "0.86", "0.9399", "0.94"])
        ),
        **{name: rng.random() < 0.93 for name in common_flags},
        **{name: rng.random() < 0.07 for name in rare_flags},
        **{name: rng.random() < 0.5 for name in balanced_flags},
        **{
            name: Decimal(rng.choice(["0", "0.0005", "0.5", "0.875", "1.25", "-0.5"]))
            for name in factor_columns.split()
        },
        **{name: rng.choice([-3, 0, 7, 8, 10, 15, 400]) for name in delay_columns},
    }


def _generate_operation(rng: Random, index: int) -> dict:
    generators = {
        "string": lambda: rng.choice(["x", "X", " x", "", 'a,"b"\n']),
        "date": lambda: _random_date(rng),
        "boolean": lambda: rng.random() < 0.3,
        "int": lambda: rng.randrange(-2, 40),
        "decimal(18,2)": lambda: _random_amount(rng),
        "decimal(8,4)": lambda: Decimal(
            rng.choice(["0.0001", "0.4", "0.6999", "0.7", "0.97"])
        ),
    }
    record = {name: generators[dtype]() for name, dtype in OPERATIONS_COLUMNS.items()}
    if rng.random() < 0.9:
        record = _with_descending_amounts(record)
    if index % 3 == 0:
        record |= {
            "billed_amount": Decimal(5000),
            "claim_from_date": date(2022, 12, 1 + index % 28),
        }
    member_id = "01" if index % 3 == 0 else rng.choice(_MEMBER_IDS)
    claim_type = (
        "CARRIER" if index % 3 == 0 else rng.choice(["CARRIER", "INPATIENT", "carrier"])
    )
    return record | {
        "claim_key": (
            f"{_KEY_PREFIXES[index % len(_KEY_PREFIXES)]}-{index}" if index else ""
        ),
        "claim_type": claim_type,
        "bene_id": member_id,
        "policy_id": f"POL-{member_id}",
        "plan_id": rng.choice("AAAABa"),
        "primary_provider_id": (
            "10" if index % 3 == 0 else rng.choice([*_CODES, "UNKNOWN_PROVIDER"])
        ),
        "claim_status": rng.choice(STATUSES),
        "review_priority": rng.choice(["LOW", "MEDIUM", "HIGH", "CRITICAL", "high"]),
        "denial_reason": rng.choice([None, None, "OTHER", "WAITING_PERIOD", ""]),
        "decision_date": rng.choice([None, _random_date(rng)]),
        "payment_date": rng.choice([None, _random_date(rng)]),
        "analysis_date": date(2023, 1, rng.randint(10, 20)),
    }


def _with_descending_amounts(record: dict) -> dict:
    amount_columns = [
        "billed_amount",
        "eligible_amount",
        "approved_amount",
        "paid_amount",
    ]
    return record | dict(
        zip(
            amount_columns,
            sorted((record[name] for name in amount_columns), reverse=True),
        )
    )


def _generate_finding(rng: Random, finding_id: int) -> dict:
    header_prefixes = ("claim_", "bene_", "primary_", "line_")
    finding_fields = {
        name: value
        for name, value in _generate_intake_claim(rng, finding_id).items()
        if not name.startswith(header_prefixes)
    }
    claim_type = rng.choice(
        ["CARRIER", "INPATIENT", "OUTPATIENT"] * 6 + ["carrier", " CARRIER"]
    )
    audit_fields = {
        "finding_id": finding_id,
        "examined_at": datetime(2024, 3, rng.randint(1, 2), tzinfo=UTC),
    }
    return (
        audit_fields
        | {"claim_key": f"{claim_type}-{rng.randrange(135)}"}
        | finding_fields
    )


def _generate_revision(rng: Random, revision_id: int) -> dict:
    record = _generate_operation(
        rng, rng.choice([7, 7, rng.randrange(300), rng.randrange(200, 300)])
    )
    overrides = [
        {rng.choice(list(record)): None},
        {
            rng.choice(
                [
                    "claim_key",
                    "queue_name",
                    "claim_status",
                    "billed_amount",
                    "fraud_alert_flag",
                ]
            ): None
        },
        {"bene_id": "🩺" * rng.choice([50, 51]), "policy_id": f"NEW-{revision_id % 2}"},
        {
            rng.choice(
                ["copay_amount", "paid_amount", "source_cms_payment_amount"]
            ): Decimal("-0.01")
        },
        {"plan_id": "C", "claim_status": "NEW", "payment_date": date(2024, 2, 29)},
        {},
        {},
    ]
    audit_fields = {
        "revision_id": revision_id,
        "revised_at": datetime(2024, 3, rng.randint(1, 3), tzinfo=UTC),
    }
    return audit_fields | record | rng.choice(overrides)


def _random_date(rng: Random) -> date:
    return date(2022, 10, 1) + timedelta(rng.randrange(130))


def _random_amount(rng: Random) -> Decimal:
    return Decimal(rng.choice([0, 1, 5, 100, 101, 2500, rng.randrange(500_000)])) / 100
