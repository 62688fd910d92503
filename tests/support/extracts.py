"""Writes extracts from rows given as dictionaries. Every value in them is made up for the tests."""

import os
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bordereau import sample_parameters as sample
from bordereau.functions.dates import DAY_MILLIS
from bordereau.sources.schemas import EXTRACT_SCHEMAS, LEVELS

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "no"',
    "a,b;c=d",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "Łø確🚗",
    "007",
]


def supplied(scale: str) -> str:
    """Return the directory of the supplied extract for a scale factor such as `sf0.01`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the table's declared schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(EXTRACT_SCHEMAS[table])), path
    )


def write_extract(extract_dir: Path, **tables: list[dict]) -> str:
    """Write a complete extract and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(EXTRACT_SCHEMAS)
    for table in EXTRACT_SCHEMAS:
        write_table(extract_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(extract_dir)


class EdgeCaseRowGenerator:
    """Generate random tables whose only guarantee is unique, non-null primary keys.

    Any other value may be null. A third of the foreign keys reference one hot key, and some are orphaned.
    Timestamps can be tied, out of order or on the boundaries used by the presets. Arrays contain duplicates,
    reversals form cycles, and field names collide when converted to column names.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        key_counts = {
            "POL": 25,
            "EXP": 30,
            "PRL": 40,
            "PCH": 40,
            "ECH": 70,
            "RCH": 900,
            "MOD": 250,
            "INV": 200,
        }
        key_counts |= {"CLM": 80, "SUB": 90, "PAY": 300, "HLD": 40, "GRC": 20, "GRP": 4}
        self.keys = {
            key_prefix: [f"{key_prefix}-{n}" for n in range(count)]
            for key_prefix, count in key_counts.items()
        }
        self.keys["POL"][0], self.keys["INV"][0] = (
            sample.POLICY_LOCATOR,
            sample.INVOICE_LOCATOR,
        )
        period_boundaries = [
            sample.HISTORY.first_instant(n)
            for n in range(sample.HISTORY.first - 2, sample.HISTORY.last + 4)
        ]
        self.landmarks = (
            period_boundaries
            + [sample.AS_OF, sample.PERIOD_END] * 4
            + [sample.EXPORT_START]
        )

    def pick(self, *values):
        return None if self.random.random() < 0.06 else self.random.choice(values)

    def link(self, key_prefix: str):
        keys = self.keys[key_prefix]
        return self.pick(
            *[keys[0]] * 6, *self.random.choices(keys, k=11), f"{key_prefix}-missing"
        )

    def time(self):
        jitter = self.random.randrange(40 * DAY_MILLIS)
        offset = self.random.choice(
            [-1, 0, 0, 1, DAY_MILLIS // 2, -30 * DAY_MILLIS, jitter]
        )
        return self.pick(self.random.choice(self.landmarks) + offset)

    def rare_time(self):
        return self.time() if self.random.random() < 0.2 else None

    def period(self, prefix: str = "") -> dict:
        timestamps = [self.time() for _ in range(self.random.choice([2, 2, 6]))]
        if None not in timestamps and self.random.random() < 0.9:
            timestamps.sort()
        end = timestamps[0] if self.random.random() < 0.04 else timestamps[-1]
        return {
            f"{prefix}start_timestamp": timestamps[0],
            f"{prefix}end_timestamp": end,
        }

    def money(self):
        unscaled = self.pick(
            0,
            50,
            -50,
            1_000_000,
            self.random.randrange(-(10**6), 10**8),
            self.random.randrange(10**7),
        )
        return None if unscaled is None else Decimal(unscaled).scaleb(-4)

    def entries(self, make_entry) -> list | None:
        entries = [make_entry() for _ in range(self.random.randrange(4))]
        return self.pick(entries, entries, entries + entries[:1], [*entries, None])

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Duplicate some rows, then assign every row a unique, sparse ID that is unrelated to time order."""
        rows = rows + self.random.choices(rows[:20], k=len(rows) // 10)
        return [
            row | {"id": row_id}
            for row, row_id in zip(
                rows, self.random.sample(range(-(2**60), 2**60), len(rows))
            )
        ]

    def field(self) -> dict:
        entity = self.random.choice([*LEVELS, "policy", "exposure"])
        values_by_field = {
            "territory": ["north", " NORTH ", "Zéphyr", "ZÉPHYR", ""],
            "insured_value": [
                "1200",
                " 15.5 ",
                "12,500",
                "n/a",
                "1.234",
                "7\n",
                "1234567890123",
            ],
            "vin": ["vin-1", " VIN-1 ", "VIN-2", "vin-é", "VIN-É", " "],
            "driver_license": [
                f"lic-{self.random.randrange(150)}",
                f" LIC-{self.random.randrange(150)}",
                "",
            ],
        }
        other_names = [
            "channel",
            "Channel",
            "discount",
            "make",
            "lender",
            "limit",
            "driver_lastname",
            "driver_firstname",
        ]
        name = self.pick(
            *values_by_field,
            *other_names,
            "drivers_1_driver_lastname",
            "odd.`name`, too",
        )
        return {
            "entity": self.random.choice([entity] * 30 + ["other"]),
            "characteristics_locator": self.link(
                {"policy": "PCH", "exposure": "ECH", "peril": "RCH"}[entity]
            ),
            "parent_name": self.pick(None, None, "drivers", "lienholders"),
            "parent_locator": self.link("GRP"),
            "field_name": name,
            "field_value": self.pick(*values_by_field.get(name, EDGE_CASE_TEXTS)),
            "is_group": self.pick(*[False] * 9, True),
        }

    def policy(self) -> dict:
        return self.period("policy_") | {
            "policyholder_locator": self.link("HLD"),
            "product_name": self.pick(
                sample.PRODUCT, sample.PRODUCT, "Personal-Auto", "home"
            ),
            "payment_schedule_name": self.pick(
                "monthly", "Monthly", "monthly ", "bimonthly", ""
            ),
            "currency": self.pick("USD", "EUR", None),
            "issued_timestamp": self.time(),
            "cancellation_timestamp": self.rare_time(),
            "grace_periods": self.entries(
                lambda: self.period()
                | {"locator": self.link("GRC"), "settled_timestamp": self.rare_time()}
            ),
        }

    def owned(self, entity: str, owner_prefix: str) -> dict:
        return self.period() | {
            "entity": self.random.choice([entity] * 25 + ["other"]),
            "owner_locator": self.link(owner_prefix),
            "name": self.pick("fire", "Fire", "two\nlines", ""),
            "replaced_timestamp": self.rare_time(),
        }

    def peril_segment(self) -> dict:
        return self.period() | {
            "peril_locator": self.link("PRL"),
            "policy_locator": self.link("POL"),
            "policy_characteristics_locator": self.link("PCH"),
            "exposure_characteristics_locator": self.link("ECH"),
            "policy_modification_locator": self.link("MOD"),
            "premium": self.money(),
            "created_timestamp": self.time(),
            "issued_timestamp": self.time(),
            "replaced_timestamp": self.rare_time(),
        }

    def modification(self) -> dict:
        return {
            "policy_locator": self.link("POL"),
            "name": self.pick(*EDGE_CASE_TEXTS),
            "type": self.pick(
                "create", "cancel", "lapse", "lapse", "reinstate", "endorse", "Lapse"
            ),
            "effective_timestamp": self.time(),
            "issued_timestamp": self.pick(*self.landmarks[:2]),
        }

    def invoice(self) -> dict:
        return {
            name: self.time()
            for name in ("created_timestamp", "updated_timestamp", "due_timestamp")
        } | {
            "id": self.random.choice(
                [self.random.randrange(50), self.random.randrange(-(2**63), 2**63)]
            ),
            "policy_locator": self.link("POL"),
            "status": self.pick("paid", "paid", "paid", "unpaid", "void", "Paid"),
            "settlement_status": self.pick(*EDGE_CASE_TEXTS),
            "settlement_type": self.pick(*EDGE_CASE_TEXTS),
        }

    def payment(self) -> dict:
        return {
            "invoice_locator": self.link("INV"),
            "posted_timestamp": self.time(),
            "reverse_timestamp": self.rare_time(),
        }

    def posting(self) -> dict:
        labels = {
            name: self.pick(*EDGE_CASE_TEXTS[:8])
            for name in ("peril_name", "tax_name", "fee_name")
        }
        return (
            self.period()
            | labels
            | {
                "policy_locator": self.link("POL"),
                "invoice_locator": self.link("INV"),
                "peril_characteristics_locator": self.link("RCH"),
                "policy_modification_locator": self.link("MOD"),
                "type": self.pick(
                    "premium",
                    "premium",
                    "commission",
                    "commission",
                    "tax",
                    "fee",
                    "Premium",
                ),
                "amount": self.money(),
                "posted_timestamp": self.time(),
                "commission_recipient": self.pick("North & Co, Inc.", "south", ""),
            }
        )

    def sub_claim(self) -> dict:
        return {
            "locator": self.link("SUB"),
            "policy_locator": self.link("POL"),
            "peril_locator": self.link("PRL"),
            "loss_reserve_id": self.pick(1, 2),
            "expense_reserve_id": self.pick(3, 4),
            "created_timestamp": self.time(),
        }

    def claim(self) -> dict:
        return {
            "policy_locator": self.link("POL"),
            "product_name": self.pick(sample.PRODUCT, "home"),
            "created_timestamp": self.time(),
            "discarded": self.pick(*[False] * 6, True),
            "sub_claims": self.entries(self.sub_claim),
        }

    def version(self) -> dict:
        return {
            name: self.time()
            for name in (
                "created_timestamp",
                "incident_timestamp",
                "notification_timestamp",
            )
        } | {
            "claim_locator": self.link("CLM"),
            "claim_status": self.pick("open", "closed", "Closed", None),
        }

    def payable(self) -> dict:
        return {
            "sub_claim_locator": self.link("SUB"),
            "reversed_locator": self.pick(None, self.link("PAY")),
            "amount": self.money(),
            "reserve_type": self.pick("loss", "loss", "expense"),
            "recipient": self.pick("garage", "insured"),
            "comment": self.pick(*EDGE_CASE_TEXTS),
            "created_timestamp": self.time(),
        }

    def reserve_version(self) -> dict:
        return {
            "reserve_id": self.pick(1, 1, 2, 3, 5),
            "amount": self.money(),
            "created_timestamp": self.time(),
        }

    def tables(self) -> dict[str, list[dict]]:
        def generate_rows(key_prefix: str, make_row, *args) -> list[dict]:
            return [
                make_row(*args) | {"locator": locator}
                for locator in self.keys[key_prefix]
            ]

        payables = generate_rows("PAY", self.payable)
        for index, reversed_index in {1: 1, 2: 3, 3: 4, 4: 2, 5: 4}.items():
            payables[index]["reversed_locator"] = f"PAY-{reversed_index}"
        return {
            "customer": [{"c_custkey": n} for n in range(7)],
            "insurance_policy": generate_rows("POL", self.policy),
            "exposure_peril": generate_rows("EXP", self.owned, "exposure", "POL")
            + generate_rows("PRL", self.owned, "peril", "EXP"),
            "policy_exposure_characteristics": (
                generate_rows("PCH", self.owned, "policy", "POL")
                + generate_rows("ECH", self.owned, "exposure", "EXP")
            ),
            "peril_characteristics": generate_rows("RCH", self.peril_segment),
            "characteristics_fields": self.numbered(
                [self.field() for _ in range(2500)]
            ),
            "policy_modification": generate_rows("MOD", self.modification),
            "invoice": generate_rows("INV", self.invoice),
            "invoice_payment": self.numbered([self.payment() for _ in range(250)]),
            "financial_transaction": self.numbered(
                [self.posting() for _ in range(2500)]
            ),
            "claim": generate_rows("CLM", self.claim),
            "claim_version": self.numbered([self.version() for _ in range(350)]),
            "claim_payable": payables,
            "reserve_version": self.numbered(
                [self.reserve_version() for _ in range(200)]
            ),
        }
