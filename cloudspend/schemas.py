"""Column layouts of the export feeds and of the typed tables built from them."""

from __future__ import annotations

# Names of the 29 positional fields of an AWS billing export line, in file order.
AWS_LINE_ITEM_FIELDS = [
    "invoice_id", "payer_account_id", "linked_account_id", "record_type", "record_id",
    "billing_period_start_date", "billing_period_end_date", "invoice_date", "payer_account_name",
    "linked_account_name", "taxation_address", "payer_po_number", "product_code", "product_name",
    "seller_of_record", "usage_type", "operation", "rate_id", "item_description", "usage_start_date",
    "usage_end_date", "usage_quantity", "blended_rate", "currency_code", "cost_before_tax", "credits",
    "tax_amount", "tax_type", "total_cost",
]
AWS_TIMESTAMP_FIELDS = {
    "billing_period_start_date", "billing_period_end_date", "invoice_date", "usage_start_date", "usage_end_date",
}
AWS_MONEY_FIELDS = {"usage_quantity", "blended_rate", "cost_before_tax", "credits", "tax_amount", "total_cost"}

# Azure usage export: stored column name for each kept zero-based field position.
AZURE_USAGE_FIELDS = [
    (0, "account_owner_id"), (1, "account_name"), (3, "subscription_id"), (4, "subscription_guid"),
    (5, "subscription_name"), (6, "billing_date"), (10, "product"), (11, "meter"), (12, "meter_category"),
    (13, "meter_subcategory"), (14, "meter_region"), (15, "meter_name"), (16, "consumed_quantity"),
    (17, "resource_rate"), (18, "extended_cost"), (19, "resource_location"), (20, "consumer_service"),
    (21, "instance_id"), (22, "service_info_1"), (23, "service_info_2"), (27, "department"),
    (28, "cost_center"), (29, "unit_of_measure"), (30, "resource_group"),
]
AZURE_MONEY_FIELDS = {"consumed_quantity", "resource_rate", "extended_cost"}

AWS_LINE_ITEMS_COLUMNS = ["line_id", "report_date", *AWS_LINE_ITEM_FIELDS, "availability_zone"]
AZURE_USAGE_COLUMNS = (
    ["line_id", "report_date"]
    + [name for _, name in AZURE_USAGE_FIELDS]
    + ["part_number", "source", "data_source", "auto_generated"]
)
AWS_DAILY_COST_COLUMNS = [
    "account_id", "linked_account_name", "report_date", "usage_start_date", "usage_end_date", "service",
    "instance_type", "amount", "unit", "data_source", "provider", "auto_generated",
]

AWS_LINE_ITEMS_DDL = ", ".join(
    ["line_id bigint", "report_date date"]
    + [
        f"{c} {'timestamp_ntz' if c in AWS_TIMESTAMP_FIELDS else 'decimal(28,10)' if c in AWS_MONEY_FIELDS else 'string'}"
        for c in AWS_LINE_ITEM_FIELDS
    ]
    + ["availability_zone string"]
)
AZURE_USAGE_DDL = ", ".join(
    ["line_id bigint", "report_date date"]
    + [
        f"{c} {'date' if c == 'billing_date' else 'decimal(28,10)' if c in AZURE_MONEY_FIELDS else 'string'}"
        for _, c in AZURE_USAGE_FIELDS
    ]
    + ["part_number string", "source string", "data_source string", "auto_generated int"]
)
AWS_DAILY_COST_DDL = (
    "account_id string, linked_account_name string, report_date date, usage_start_date date, "
    "usage_end_date date, service string, instance_type string, amount decimal(28,10), unit string, "
    "data_source string, provider string, auto_generated int"
)
STAGING_DDL = (
    "report_date date, provider string, data_source string, account_key string, usage_date date, "
    "service string, cost decimal(28,10), currency string, engagement string"
)
REPORT_DDL = "report_date date, engagement string, provider string, currency string, total_cost decimal(38,10)"
