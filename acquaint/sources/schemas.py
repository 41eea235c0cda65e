"""Declared schemas of all source tables, as mappings from column name to SQL type."""

SERVICE_TABLES = {
    "activity_log": {
        "event_id": "bigint",
        "account_id": "bigint",
        "occurred_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "event_name": "string",
        "platform": "string",
        "product_id": "bigint",
        "duration_ms": "int",
        "payload": "string",
    },
    "payments": {
        "payment_id": "bigint",
        "revision": "int",
        "account_id": "bigint",
        "product_id": "bigint",
        "amount": "decimal(12,2)",
        "pay_method": "string",
        "pay_status": "string",
        "created_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "remark": "string",
    },
    "accounts": {
        "account_id": "bigint",
        "created_at": "timestamp_ntz",
        "channel_id": "bigint",
        "referrer_id": "bigint",
        "display_name": "string",
        "home_area": "string",
        "plan_code": "string",
        "about_text": "string",
    },
    "account_updates": {
        "update_id": "bigint",
        "account_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "display_name": "string",
        "home_area": "string",
        "plan_code": "string",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "list_price": "decimal(12,2)",
    },
    "channels": {
        "channel_id": "bigint",
        "channel_name": "string",
        "channel_kind": "string",
    },
}

ORDER_TABLES = {
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    "customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
    "nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
    "region": {"r_regionkey": "int", "r_name": "string"},
}

SCHEMAS = {**SERVICE_TABLES, **ORDER_TABLES}

# Account columns that are set by an update.
PROFILE_COLUMNS = ("display_name", "home_area", "plan_code")


def to_ddl(columns: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
