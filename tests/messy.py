"""Generate small operational tables with the dirty data and edge cases the source allows.

All names, national IDs and codes are synthetic test data. Values are sampled from short lists, so
ties, duplicate keys and boundary values are common. Foreign keys are skewed: a third of them
reference a single hot key.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table

TICK = timedelta(microseconds=1)

# Month ends, run cutoffs, and the hours that daylight saving skips and repeats in New York.
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
    datetime(2025, 6, 17),
    datetime(2025, 7, 1),
    datetime(2025, 12, 18),
]
DELAYS = [
    timedelta(hours=hours) + offset
    for hours in (-72, 0, 0, 2, 24, 72, 14 * 24, 720)
    for offset in (-TICK, 0 * TICK, TICK)
]
AMOUNTS = [
    "0",
    "0.0001",
    "-100",
    "100",
    "100",
    "250.5",
    "50000",
    "100000",
    "123456789012345.6789",
]
NAMES = ["Ann", "ann ", "ANN", " Ann", "Änn", "", "Bo", "بدر"]
BADGES = ["QR-1", "QR-1", "qr-1 ", "QR-2", "QR-3", "QR-4", " QR-4", "QR-5", "", "  "]
STATUSES = [
    "Paid",
    "Paid",
    "Paid",
    "paid ",
    "PAID",
    " Paid",
    "Paid\t",
    "Pending",
    "Failed",
]
SHOP_NAMES = ["Ali Store", "ali store ", "Ali Stores", "Alí Stor", "Al", "A", "", " "]
SHOP_NAMES += ["بدر", "بدور"]
DISTRIBUTOR_NAMES = ["Good", "good ", "Fine", "Téch", "Test-Distributor", "Sound"]
DISTRIBUTOR_NAMES += [
    "BIOTECHNICA",
    "a\nzzjunk",
    "My Test Distributor",
    "Tech zzjunk",
    None,
]
COORDINATES = [
    (31.5, 74.3),
    (0, 0),
    (0, 0.0004),
    (-10, 179.9997),
    (-10, -180),
    (89.9997, 5),
    (90, -120),
]
COORDINATES += [(91, 74.3), (-0.0, 3), (float("nan"), 3)]


def write_messy_tables(folder: Path, seed: int) -> str:
    for name, rows in generate_messy_tables(random.Random(seed)).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def generate_messy_tables(rng: random.Random) -> dict[str, list[dict]]:
    tables: dict[str, list[dict]] = {}

    def sample_timestamp(base_time: datetime | None = None) -> datetime:
        return (base_time or rng.choice(TIMESTAMPS)) + rng.choice(DELAYS)

    def one_of(values: list):
        return lambda row: rng.choice(values)

    def foreign_key(table: str):
        ids = [parent["id"] for parent in tables[table]]
        return one_of([*ids, *ids[:1] * (len(ids) // 2), *[-7] * (1 + len(ids) // 20)])

    def timestamp(base_column: str | None = None):
        return lambda row: sample_timestamp(row.get(base_column))

    def add_table(
        name: str,
        num_rows: int,
        required=(),
        num_duplicates: int = 0,
        event_time_column=None,
        **columns,
    ) -> None:
        rows = []
        for base_id in rng.sample(range(3 * num_rows), num_rows):
            row = {"id": (base_id - 2) * (2**50 if base_id % 5 == 0 else 1)}
            for column, generate in columns.items():
                row[column] = (
                    generate(row) if column in required or rng.random() > 0.08 else None
                )
            rows.append(
                {**row, "synced_at": sample_timestamp(row.get(event_time_column))}
            )
        tables[name] = rows + rng.choices(rows, k=num_duplicates)

    national_ids = [f"N-{number}" for number in range(50)] + [
        "n-1 ",
        "",
        " ",
        "N000-000000-0",
    ] * 2
    codes = [f"S-{number}" for number in range(60)] + ["s-1 ", "N-2", "", " "] * 2
    sample_amount = one_of(AMOUNTS)
    distributor_name_iter = iter(DISTRIBUTOR_NAMES)

    add_table("brand_principals", 5, principal_name=one_of(["Tea", "TEA ", "Soap"]))
    add_table(
        "distributors",
        len(DISTRIBUTOR_NAMES),
        required=["distributor_name"],
        distributor_name=lambda row: next(distributor_name_iter),
        city=one_of(["North", "South"]),
    )
    add_table(
        "dist_centers",
        20,
        dist_center_name=one_of(["Depot", "Yard"]),
        distributor_id=foreign_key("distributors"),
        principal_id=foreign_key("brand_principals"),
    )
    add_table(
        "app_users",
        24,
        first_name=one_of(NAMES),
        last_name=one_of(NAMES[:3]),
        user_name=one_of(NAMES),
        national_id=one_of(national_ids[:6] + national_ids[-4:]),
        created_date=timestamp(),
        last_login=timestamp(),
        qr_code=one_of(BADGES),
        dist_center_id=foreign_key("dist_centers"),
    )
    role_columns = {"user_id": foreign_key("app_users"), "role_id": one_of([4, 4, 2])}
    add_table("user_roles", 30, required=role_columns, num_duplicates=5, **role_columns)
    for user_role in tables["user_roles"]:
        user_role.pop("id", None)
    add_table(
        "shops",
        100,
        shop_code=one_of(codes),
        shop_name=one_of(SHOP_NAMES),
        national_id=one_of(national_ids),
        shop_category=one_of(["Kiosk", "kiosk ", "Bakery"]),
        rso_id=foreign_key("app_users"),
        created_date=timestamp(),
        modified_date=timestamp("created_date"),
        area=one_of(["East", "EAST", "West", ""]),
    )
    for shop in tables["shops"][5:]:
        lat, lon = rng.choice(COORDINATES)
        shop.update(lat=lat - rng.choice([0, 0.0004, 0.0011]), lon=lon)
    add_table(
        "distributor_shops",
        90,
        shop_code=one_of(codes),
        shop_name=one_of(SHOP_NAMES),
        shop_id=foreign_key("shops"),
        dist_center_id=foreign_key("dist_centers"),
        induction_rso_id=foreign_key("app_users"),
    )
    add_table(
        "shop_orders",
        300,
        event_time_column="order_date",
        distributor_shop_id=foreign_key("distributor_shops"),
        dist_center_id=foreign_key("dist_centers"),
        shop_id=foreign_key("shops"),
        delivery_agent_id=foreign_key("app_users"),
        delivery_agent_name=one_of(["Ann Ann", "ann ANN ", "Bo", ""]),
        order_date=timestamp(),
        order_delivery_date=timestamp("order_date"),
        net_sales=sample_amount,
        original_net_sales=sample_amount,
        invoice_number=one_of(codes),
        platform_invoice_number=one_of(codes),
        order_amount_to_pay=sample_amount,
        amount_paid=sample_amount,
        order_status=one_of(STATUSES),
    )
    add_table(
        "shop_order_transactions",
        700,
        num_duplicates=150,
        event_time_column="created_date",
        transaction_id=one_of(["T-1", "t-1 ", "T-2", "", " "]),
        shop_order_id=foreign_key("shop_orders"),
        payment_type=one_of(["Cash", "cash ", "Wallet"]),
        amount=sample_amount,
        order_status=one_of(STATUSES),
        created_date=timestamp(),
        mfi_type=one_of(["Purse", "PURSE"]),
        till_id=one_of(["T1", "T2"]),
        delivery_qr_code=one_of([*BADGES, "QR-9"]),
    )
    change_tables = {
        "shop_link_changes": {
            "distributor_shop_id": foreign_key("distributor_shops"),
            "shop_id": foreign_key("shops"),
        },
        "shop_order_changes": {
            "shop_order_id": foreign_key("shop_orders"),
            "is_deleted": one_of([True, False, False]),
            "order_status": one_of(STATUSES),
            "net_sales": sample_amount,
            "amount_paid": sample_amount,
            "order_delivery_date": timestamp(),
        },
        "payment_status_changes": {
            "shop_transaction_id": foreign_key("shop_order_transactions"),
            "order_status": one_of(STATUSES),
        },
    }
    for name, columns in change_tables.items():
        required = [next(iter(columns)), "is_deleted", "changed_at"]
        add_table(
            name,
            200,
            required=required,
            num_duplicates=20,
            changed_at=timestamp(),
            **columns,
        )
    return tables
