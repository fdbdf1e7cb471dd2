"""Column expressions used across the operators; all built-in Spark functions."""

from perilscope.functions.columns import (
    clean_loss,
    country_of,
    lob_id_of,
    round_half_even,
    to_millis,
    utc_month,
)

__all__ = ["clean_loss", "country_of", "lob_id_of", "round_half_even", "to_millis", "utc_month"]
