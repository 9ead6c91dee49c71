"""Column expressions shared by the operators."""

from seglab.functions.columns import (
    cut_right_closed,
    fixed_width_parts,
    interval_label,
    is_missing,
    nan_to_null,
    recode,
    student_t_p,
)
