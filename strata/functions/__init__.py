"""Column expressions shared by the jobs (all JVM-side, inside codegen)."""

from strata.functions.columns import (
    epoch_text,
    epoch_timestamp,
    md5_key,
    round_half_up,
    size_or_zero,
    true_flag,
)

__all__ = ["epoch_text", "epoch_timestamp", "md5_key", "round_half_up", "size_or_zero",
           "true_flag"]
