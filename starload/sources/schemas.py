"""Declared schemas for the operational tables and their change feeds.

The last column of every table is ``synced_at``, the time the row reached the database.
"""

from starload.sources.frames import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    MONEY,
    TEXT,
    TIME,
    schema_of,
)

OPERATIONAL_TABLES = {
    "brand_principals": schema_of(id=BIGINT, principal_name=TEXT, synced_at=TIME),
    "distributors": schema_of(
        id=BIGINT, distributor_name=TEXT, city=TEXT, synced_at=TIME
    ),
    "dist_centers": schema_of(
        id=BIGINT,
        dist_center_name=TEXT,
        distributor_id=BIGINT,
        principal_id=BIGINT,
        synced_at=TIME,
    ),
    "app_users": schema_of(
        id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        user_name=TEXT,
        national_id=TEXT,
        created_date=TIME,
        last_login=TIME,
        qr_code=TEXT,
        dist_center_id=BIGINT,
        synced_at=TIME,
    ),
    "user_roles": schema_of(user_id=BIGINT, role_id=INT, synced_at=TIME),
    "shops": schema_of(
        id=BIGINT,
        shop_code=TEXT,
        shop_name=TEXT,
        national_id=TEXT,
        shop_category=TEXT,
        rso_id=BIGINT,
        created_date=TIME,
        modified_date=TIME,
        locality=TEXT,
        area=TEXT,
        lat=DOUBLE,
        lon=DOUBLE,
        synced_at=TIME,
    ),
    "distributor_shops": schema_of(
        id=BIGINT,
        shop_code=TEXT,
        shop_name=TEXT,
        shop_id=BIGINT,
        dist_center_id=BIGINT,
        induction_rso_id=BIGINT,
        synced_at=TIME,
    ),
    "shop_orders": schema_of(
        id=BIGINT,
        distributor_shop_id=BIGINT,
        dist_center_id=BIGINT,
        shop_id=BIGINT,
        delivery_agent_id=BIGINT,
        delivery_agent_name=TEXT,
        order_date=TIME,
        order_delivery_date=TIME,
        net_sales=MONEY,
        original_net_sales=MONEY,
        invoice_number=TEXT,
        platform_invoice_number=TEXT,
        order_amount_to_pay=MONEY,
        amount_paid=MONEY,
        order_status=TEXT,
        synced_at=TIME,
    ),
    "shop_order_transactions": schema_of(
        id=BIGINT,
        transaction_id=TEXT,
        shop_order_id=BIGINT,
        payment_type=TEXT,
        amount=MONEY,
        order_status=TEXT,
        created_date=TIME,
        mfi_type=TEXT,
        till_id=TEXT,
        sender_contact_no=TEXT,
        delivery_qr_code=TEXT,
        synced_at=TIME,
    ),
}

CHANGE_FEEDS = {
    "shop_link_changes": schema_of(
        id=BIGINT,
        distributor_shop_id=BIGINT,
        shop_id=BIGINT,
        changed_at=TIME,
        synced_at=TIME,
    ),
    "shop_order_changes": schema_of(
        id=BIGINT,
        shop_order_id=BIGINT,
        is_deleted=BOOLEAN,
        order_status=TEXT,
        net_sales=MONEY,
        amount_paid=MONEY,
        order_delivery_date=TIME,
        changed_at=TIME,
        synced_at=TIME,
    ),
    "payment_status_changes": schema_of(
        id=BIGINT,
        shop_transaction_id=BIGINT,
        order_status=TEXT,
        changed_at=TIME,
        synced_at=TIME,
    ),
}

SOURCE_SCHEMAS = OPERATIONAL_TABLES | CHANGE_FEEDS

# (child table, foreign key column, parent table). Keys reference the parent's id; none is enforced.
FOREIGN_KEYS = (
    ("dist_centers", "distributor_id", "distributors"),
    ("dist_centers", "principal_id", "brand_principals"),
    ("app_users", "dist_center_id", "dist_centers"),
    ("user_roles", "user_id", "app_users"),
    ("shops", "rso_id", "app_users"),
    ("distributor_shops", "shop_id", "shops"),
    ("distributor_shops", "dist_center_id", "dist_centers"),
    ("distributor_shops", "induction_rso_id", "app_users"),
    ("shop_orders", "distributor_shop_id", "distributor_shops"),
    ("shop_orders", "dist_center_id", "dist_centers"),
    ("shop_orders", "shop_id", "shops"),
    ("shop_orders", "delivery_agent_id", "app_users"),
    ("shop_order_transactions", "shop_order_id", "shop_orders"),
)
