"""Declared schemas of the twelve raw source tables.

Money is decimal(19,4), line totals decimal(38,6), ids bigint and times
timestamp without zone.  Every field is nullable: the raw extracts guarantee
non-null values only for some columns and the loader never casts or filters.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
LINE_TOTAL = T.DecimalType(38, 6)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "territory": _schema(
        ("territory_id", LONG), ("name", STR), ("country_code", STR),
        ("country_name", STR), ("territory_group", STR), ("modified_date", TS),
    ),
    "state_province": _schema(
        ("state_province_id", LONG), ("state_province_code", STR), ("name", STR),
        ("country_code", STR), ("country_name", STR), ("is_only_state_province", BOOL),
        ("territory_id", LONG), ("modified_date", TS),
    ),
    "product": _schema(
        ("product_id", LONG), ("name", STR), ("product_number", STR),
        ("make_flag", BOOL), ("finished_goods_flag", BOOL), ("color", STR),
        ("safety_stock_level", INT), ("reorder_point", INT),
        ("standard_cost", MONEY), ("list_price", MONEY), ("size", STR),
        ("weight", T.DecimalType(8, 2)), ("product_line", STR),
        ("model_id", LONG), ("model_name", STR),
        ("subcategory_id", LONG), ("subcategory_name", STR),
        ("category_id", LONG), ("category_name", STR),
        ("sell_start_date", TS), ("sell_end_date", TS), ("modified_date", TS),
    ),
    "cost_history": _schema(
        ("product_id", LONG), ("start_date", TS), ("end_date", TS),
        ("standard_cost", MONEY), ("modified_date", TS),
    ),
    "price_history": _schema(
        ("product_id", LONG), ("start_date", TS), ("end_date", TS),
        ("list_price", MONEY), ("modified_date", TS),
    ),
    "store": _schema(
        ("entity_id", LONG), ("name", STR), ("sales_person_id", LONG),
        ("demographics", STR), ("modified_date", TS),
    ),
    "person": _schema(
        ("entity_id", LONG), ("person_type", STR), ("title", STR),
        ("first_name", STR), ("middle_name", STR), ("last_name", STR),
        ("suffix", STR), ("email_promotion", INT), ("modified_date", TS),
    ),
    "sales_customer": _schema(
        ("customer_id", LONG), ("person_id", LONG), ("store_id", LONG),
        ("territory_id", LONG), ("modified_date", TS),
    ),
    "entity_address": _schema(
        ("entity_id", LONG), ("address_id", LONG), ("address_type", STR),
        ("address_line1", STR), ("address_line2", STR), ("city", STR),
        ("state_province_id", LONG), ("postal_code", STR), ("modified_date", TS),
    ),
    "credit_card": _schema(
        ("card_id", LONG), ("card_type", STR), ("card_number", STR),
        ("exp_month", INT), ("exp_year", INT), ("modified_date", TS),
    ),
    "order_header": _schema(
        ("order_id", LONG), ("revision_number", INT), ("order_date", TS),
        ("due_date", TS), ("ship_date", TS), ("status", INT),
        ("online_order_flag", BOOL), ("sales_order_number", STR),
        ("purchase_order_number", STR), ("customer_id", LONG),
        ("sales_person_id", LONG), ("territory_id", LONG), ("ship_method", STR),
        ("credit_card_id", LONG), ("credit_card_approval_code", STR),
        ("sub_total", MONEY), ("tax_amt", MONEY), ("freight", MONEY),
        ("total_due", MONEY), ("comment", STR), ("modified_date", TS),
    ),
    "order_line": _schema(
        ("line_id", LONG), ("order_id", LONG), ("carrier_tracking_number", STR),
        ("order_qty", INT), ("product_id", LONG), ("special_offer_id", INT),
        ("unit_price", MONEY), ("unit_price_discount", MONEY),
        ("line_total", LINE_TOTAL), ("modified_date", TS),
    ),
    "special_offer": _schema(
        ("special_offer_id", LONG), ("description", STR), ("max_discount", MONEY),
        ("start_date", TS), ("end_date", TS), ("modified_date", TS),
    ),
}

# Catalogue and geography tables have a fixed size, independent of sales volume.
# Joins may broadcast them once their estimated size has been checked against this bound.
FIXED_TABLES = ("territory", "state_province", "product", "cost_history", "price_history", "special_offer")
FIXED_TABLE_MAX_BYTES = 32 << 20

# The tables that the load job copies; special offers are a catalogue of their own.
TABLE_NAMES = tuple(name for name in SCHEMAS if name != "special_offer")
