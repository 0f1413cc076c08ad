"""Explicit schemas for every table that is read or written. Schemas are never inferred from files."""

Schema = dict[str, str]

# Documents are read with four decimal places, so quantity * price stays exact in 38 digits.
DOCUMENT_QUANTITY = "decimal(14,4)"
DOCUMENT_MONEY = "decimal(22,4)"
DOCUMENT_TOTAL = "decimal(32,4)"
DOCUMENT_TABLES = "array<array<array<string>>>"

# The warehouse stores two decimal places.
QUANTITY = "decimal(10,2)"
MONEY = "decimal(15,2)"

DOCUMENT_AMOUNTS: Schema = {
    "quantity": DOCUMENT_QUANTITY,
    "unit_price": DOCUMENT_MONEY,
    "line_total": DOCUMENT_MONEY,
}
LINE_AMOUNTS: Schema = {"quantity": QUANTITY, "unit_price": MONEY, "line_total": MONEY}
ORDER_TOTALS: Schema = {
    "total_amount": MONEY,
    "total_quantity": "int",
    "line_count": "int",
}
FISCAL_PERIOD: Schema = {
    "fiscal_year": "int",
    "fiscal_quarter": "int",
    "fiscal_month": "int",
}
FISCAL_MONTH_COLUMNS = ("fiscal_year", "fiscal_month")
ORDER_HEADER: Schema = {
    "so_number": "string",
    "invoice_symbol": "string",
    "invoice_number": "string",
    "order_date": "date",
    "customer_code": "string",
}
DEALER: Schema = {
    "customer_code": "string",
    "customer_name": "string",
    "tax_code": "string",
    "address": "string",
    "province_id": "bigint",
}
PRODUCT_DECISION: Schema = {
    "product_code": "string",
    "product_name": "string",
    "line_id": "bigint",
}
MAIL_LOG: Schema = {
    "message_id": "string",
    "from_address": "string",
    "received_at": "timestamp",
    "attachment_name": "string",
    "so_number": "string",
    "processing_status": "string",
    "error_message": "string",
}

TABLES: dict[str, Schema] = {
    # Incoming email, raw and decoded.
    "source_files": {"path": "string", "modified_at": "timestamp", "content": "binary"},
    "order_docs": {
        "path": "string",
        "message_id": "string",
        "from_address": "string",
        "from_name": "string",
        "subject": "string",
        "received_at": "timestamp",
        "body_text": "string",
        "attachment_name": "string",
        "doc_text": "string",
        "doc_tables": DOCUMENT_TABLES,
        "read_error": "string",
    },
    # Pipeline exports and the inputs to a staged load.
    "stage_so": {
        **ORDER_HEADER,
        "customer_tax_code": "string",
        "customer_name": "string",
        "customer_address": "string",
        **ORDER_TOTALS,
    },
    "stage_ol": {
        "so_number": "string",
        "line_no": "int",
        "product_code": "string",
        "product_name": "string",
        "unit": "string",
        **LINE_AMOUNTS,
    },
    "stage_log": MAIL_LOG,
    "review_required": {
        "so_number": "string",
        "message_id": "string",
        "received_at": "timestamp",
        "customer_tax_code": "string",
        "customer_name": "string",
        "review_flags": "string",
        "suggested_action": "string",
    },
    # Effective-dated: each entry holds a business's name and trading status until its next entry.
    "tax_registry": {
        "entry_id": "bigint",
        "tax_code": "string",
        "registered_name": "string",
        "is_trading": "boolean",
        "effective_date": "date",
    },
    # Manual review decisions for placeholder products.
    "product_decision": PRODUCT_DECISION,
    # Warehouse tables.
    "dealer": DEALER,
    "merged_dealer": {**DEALER, "survivor_code": "string"},
    "dealer_alias": {
        "customer_code": "string",
        "tax_code": "string",
        "survivor_code": "string",
    },
    "province": {
        "province_id": "bigint",
        "province_name": "string",
        "region": "string",
    },
    "product": {
        "product_code": "string",
        "product_name": "string",
        "line_id": "bigint",
        "color": "string",
        "unit": "string",
        "is_active": "boolean",
    },
    "product_line": {
        "line_id": "bigint",
        "line_name": "string",
        "group_code": "string",
        "group_name": "string",
    },
    "product_group": {"group_code": "string", "group_name": "string"},
    "refused_decision": {**PRODUCT_DECISION, "reason": "string"},
    "sales_order": {
        "order_id": "bigint",
        **ORDER_HEADER,
        **ORDER_TOTALS,
        **FISCAL_PERIOD,
    },
    "order_line": {
        "line_id": "bigint",
        "order_id": "bigint",
        "so_number": "string",
        "product_code": "string",
        **LINE_AMOUNTS,
    },
    "email_log": {"log_id": "bigint", **MAIL_LOG, "processed_at": "timestamp"},
    "set_aside": {
        "order_key": "string",
        "so_number": "string",
        "order_date": "date",
        "tax_code": "string",
        "customer_name": "string",
        "total_amount": MONEY,
        "reason": "string",
    },
    # line_id identifies the order line; line_id_fk references the product line.
    "fact_sales": {
        "order_date": "date",
        **FISCAL_PERIOD,
        "week_of_year": "smallint",
        "so_number": "string",
        "order_id": "bigint",
        "line_id": "bigint",
        "customer_code": "string",
        "customer_name": "string",
        "province_id": "bigint",
        "province_name": "string",
        "region": "string",
        "product_code": "string",
        "product_name": "string",
        "color": "string",
        "line_id_fk": "bigint",
        "line_name": "string",
        "group_code": "string",
        "group_name": "string",
        **LINE_AMOUNTS,
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def cast_expressions(schema: Schema) -> list[str]:
    """Return ``selectExpr`` arguments that select the schema's columns and cast them to its types."""
    return [f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()]
