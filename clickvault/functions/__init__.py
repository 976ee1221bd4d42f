"""Column expressions: typing of raw text, masks, money and UTC calendar parts."""

from clickvault.functions.masks import (
    mask_credit_card,
    mask_email,
    mask_ip,
    mask_name,
    mask_user_id,
    mask_users,
    register_mask_functions,
)
from clickvault.functions.money import half_up_mean, half_up_ratio, revenue, safe_rate
from clickvault.functions.parse import (
    parse_event_timestamp,
    parse_quantity,
    parse_unit_price,
    type_events,
)
from clickvault.functions.timeparts import utc_date, utc_hour_start, week_start

__all__ = [
    "half_up_mean",
    "half_up_ratio",
    "mask_credit_card",
    "mask_email",
    "mask_ip",
    "mask_name",
    "mask_user_id",
    "mask_users",
    "parse_event_timestamp",
    "parse_quantity",
    "parse_unit_price",
    "register_mask_functions",
    "revenue",
    "safe_rate",
    "type_events",
    "utc_date",
    "utc_hour_start",
    "week_start",
]
