"""Column expressions (JVM-side, code-generated) used across the package."""

from starforge.functions.dates import (
    SAS_EPOCH,
    calendar_parts,
    date_from_parts,
    epoch_days_to_date,
    text_to_date,
)
from starforge.functions.scalars import (
    composite_key,
    hemisphere_label,
    nan_to_null,
    number_to_text,
    present,
    round_half_even,
    split_coordinates,
    split_part_double,
    suffix,
    text_of_number,
    truncate_to_int,
)

__all__ = [
    "SAS_EPOCH",
    "calendar_parts",
    "composite_key",
    "date_from_parts",
    "epoch_days_to_date",
    "hemisphere_label",
    "nan_to_null",
    "number_to_text",
    "present",
    "round_half_even",
    "split_coordinates",
    "split_part_double",
    "suffix",
    "text_of_number",
    "text_to_date",
    "truncate_to_int",
]
