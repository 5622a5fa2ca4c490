"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from wattwise.functions.columns import (
    clean_name,
    dec_ratio,
    double_ratio,
    full_name,
    money_text,
    null_safe_differs,
    pct,
    round_money,
    row_fingerprint,
    splice,
    yes_no,
)
