"""Column expressions shared by all jobs. Every function returns a native Column."""

from cargaflow.functions.text import (
    WHITESPACE_CLASS, STRIP_PATTERN, LINE_BREAK_PATTERN,
    clean, fold_upper, fold_lower, is_digits, first_line, split_lines, contains_any,
)
from cargaflow.functions.dates import parse_event_time, format_event_time, utc_date_text, arrival_day, serial_time
from cargaflow.functions.arrays import (
    folded_cells, has_all, position_of, first_position_where, cell_at, field, payload_records,
)
