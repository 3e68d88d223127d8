"""Small source snapshots for two consecutive days, with one example of each case loads must handle.

All people, national IDs and badge QR codes are synthetic test data.
"""

from copy import deepcopy


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


FIRST_DAY = {
    "brand_principals": make_rows("id principal_name", (1, "Tea")),
    "distributors": make_rows(
        "id distributor_name", (1, "Good"), (2, "BIOTECHNICA"), (3, None)
    ),
    "dist_centers": make_rows(
        "id distributor_id principal_id",
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, 1, 9),
        (5, None, 1),
    ),
    "app_users": make_rows(
        "id first_name last_name national_id qr_code dist_center_id created_date",
        (1, "Ann", "Lee", "N-1", None, None, "2024-12-30 23:59:59.997"),
        (2, "Bo", None, "n-1 ", None, None, None),
        (3, "Cy", "Roe", None, "SAME", 1, None),
        (4, "CY", "ROE ", None, "same ", 2, None),
        (5, "Di", "Poe", None, "SHARED", 1, None),
        (6, "Ed", None, None, "SHARED", 1, None),
        (7, "Flo", "Moe", None, "LATER", 9, None),
    ),
    "user_roles": make_rows(
        "user_id role_id", (1, 4), (1, 4), (1, 2), (2, 4), (3, 2), (99, 4)
    ),
    "shops": make_rows(
        "id shop_code national_id rso_id",
        (1, "A", "N-1", 1),
        (2, "a ", "N-8", 2),
        (3, None, "N-1", 3),
        (4, "B", "N-9", 99),
    ),
    "distributor_shops": make_rows(
        "id shop_id dist_center_id induction_rso_id",
        (1, None, 1, 1),
        (2, 1, 2, 3),
        (3, 1, 1, None),
        (4, 1, 1, None),
        (5, 1, 1, None),
    ),
    "shop_orders": make_rows(
        "id distributor_shop_id dist_center_id shop_id order_status delivery_agent_id",
        (11, 1, 1, 1, "Pending", 3),
        (12, 9, 2, 0, "Pending", 6),
        (13, 1, 1, 1, "Pending", None),
    ),
    "shop_order_transactions": make_rows(
        "id shop_order_id order_status delivery_qr_code amount",
        (1, 11, "paid ", "Same", 10),
        (1, 11, "paid ", "Same", 10),
        (2, 11, "Paid", "SHARED", 20),
        (3, 11, "Pending", "SAME", 30),
        (4, 10, "Paid", "SAME", 40),
        (5, 11, "Paid", "LATER", 50),
        (6, 11, "Paid", None, 60),
    ),
}


def _build_next_day_tables() -> dict[str, list[dict]]:
    tables = deepcopy(FIRST_DAY)
    tables["app_users"][6].update(dist_center_id=1, national_id="N-9")
    tables["shops"].append({"id": 0, "shop_code": "A"})
    for record, shop_id in zip(
        tables["distributor_shops"], [1, 2, 1, None, 99], strict=True
    ):
        record["shop_id"] = shop_id
    tables["shop_orders"][0]["order_status"] = "Paid"
    tables["shop_orders"][2] = {"id": 10}
    tables["shop_order_transactions"][3]["order_status"] = "Paid"
    return tables


NEXT_DAY = _build_next_day_tables()

FIRST_DAY_COUNTS = [1, 2, 4, 4, 5, 0, 3, 3]
NEXT_DAY_COUNTS = [0, 0, 1, 1, 0, 2, 1, 3]
