"""Declared schemas of the operational retail tables.

Every table is read under these schemas, never inferred, so a file written
with a drifting type fails loudly instead of silently changing results.
Money is decimal in rupees, percents are decimal(5,2) from 0 to 100 and
timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL: dict[str, str] = {
    "categories": (
        "category_id bigint, category_name string, description string, "
        "parent_category_id bigint, is_active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "customer_tiers": (
        "tier_id bigint, tier_name string, min_purchases decimal(12,2), "
        "discount_percentage decimal(5,2), benefits string, created_at timestamp_ntz"
    ),
    "payment_methods": (
        "payment_method_id bigint, method_name string, "
        "processing_fee_percentage decimal(5,2), is_active boolean, created_at timestamp_ntz"
    ),
    "employees": (
        "employee_id bigint, name string, email string, phone string, position string, "
        "department string, city string, hire_date date, salary decimal(10,2), "
        "commission_rate decimal(5,2), manager_id bigint, is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "products": (
        "product_id bigint, name string, description string, category_id bigint, sku string, "
        "price decimal(10,2), cost_price decimal(10,2), stock int, reorder_level int, "
        "is_active boolean, specifications string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "customer_changes": (
        "change_id bigint, customer_id bigint, name string, email string, phone string, address string, "
        "city string, state string, zip_code string, changed_at timestamp_ntz"
    ),
    "customers": (
        "customer_id bigint, name string, email string, phone string, address string, "
        "city string, state string, zip_code string, country string, tier_id bigint, "
        "registration_date date, last_purchase_date date, total_spent decimal(12,2), "
        "preferences string, is_active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "sale_headers": (
        "sale_id bigint, customer_id bigint, employee_id bigint, sale_date timestamp_ntz, "
        "payment_method_id bigint, subtotal decimal(12,2), discount_amount decimal(10,2), "
        "tax_amount decimal(10,2), shipping_amount decimal(10,2), total_amount decimal(12,2), "
        "status string, notes string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "sale_details": (
        "sale_detail_id bigint, sale_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(10,2), discount decimal(5,2), line_total decimal(10,2), "
        "created_at timestamp_ntz"
    ),
    "inventory_transactions": (
        "transaction_id bigint, product_id bigint, transaction_type string, quantity int, "
        "unit_cost decimal(10,2), reference_id bigint, reference_type string, "
        "transaction_date timestamp_ntz, notes string, created_by bigint"
    ),
    "audit_log": (
        "log_id bigint, table_name string, action_type string, record_id bigint, "
        "old_values string, new_values string, changed_by string, changed_at timestamp_ntz, "
        "ip_address string, user_agent string"
    ),
    "funnel_events": (
        "event_id bigint, session_id string, customer_id bigint, event_type string, "
        "event_data string, created_at timestamp_ntz"
    ),
    "ab_test_results": (
        "test_id bigint, test_name string, variant string, customer_id bigint, "
        "converted boolean, revenue decimal(12,2), created_at timestamp_ntz"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of an operational table."""
    return StructType.fromDDL(TABLE_DDL[name])
