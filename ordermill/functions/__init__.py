"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from ordermill.functions.core import (
    array_count,
    array_filter_above,
    array_get,
    date_from_epoch_ms,
    exact_mean,
    host_of,
    month_start,
    net_price,
    parse_yyyymmdd,
    quarter_start,
    shift_date,
    strip_unicode_space,
    year_text,
)
