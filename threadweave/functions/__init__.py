"""Column expressions shared by the operators (all JVM-side, no Python UDF)."""

from threadweave.functions.columns import (
    draw_index, edge_label, epoch_millis, epoch_seconds, hour_start, mark_random,
    month_from_path, month_label, normalize_month, pair_key,
)
