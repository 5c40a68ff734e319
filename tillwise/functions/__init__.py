"""Column expressions shared by the jobs: money and time formats, phones, labels, links."""

from tillwise.functions.text import (
    format_money, normalize_phone, or_default, parse_label, percent_encode, product_label,
    strip_outer_space, utc_date, utc_month, wall_clock,
)
