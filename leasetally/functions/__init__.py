"""Column expressions and driver-side helpers used by every operator."""

from leasetally.functions.money import (
    CENTS,
    UNIT_PRICE,
    cents,
    money_product,
    round_cents,
    unit_price,
    whole,
    zero_if_null,
)
from leasetally.functions.periods import (
    billing_period,
    billing_period_col,
    id_label,
    month_end,
    previous_month_end,
    report_label,
    row_date_label,
    upload_label,
)
from leasetally.functions.text import (
    NA_TEXT,
    client_key_from_title,
    export_kind,
    file_name,
    is_decimal_text,
    is_present,
    na_to_null,
    starts_with_any,
    starts_with_literal,
    truncated_quantity,
    type_code,
)

__all__ = [
    "CENTS",
    "NA_TEXT",
    "UNIT_PRICE",
    "billing_period",
    "billing_period_col",
    "cents",
    "client_key_from_title",
    "export_kind",
    "file_name",
    "id_label",
    "is_decimal_text",
    "is_present",
    "money_product",
    "month_end",
    "na_to_null",
    "previous_month_end",
    "report_label",
    "round_cents",
    "row_date_label",
    "starts_with_any",
    "starts_with_literal",
    "truncated_quantity",
    "type_code",
    "unit_price",
    "upload_label",
    "whole",
    "zero_if_null",
]
