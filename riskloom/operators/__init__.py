"""Reusable DataFrame operators."""

from riskloom.operators.dedup import distinct_rows, distinct_table_rows, tag_orphans
from riskloom.operators.encode import apply_codes, fit_codes, fit_levels, one_hot_features
from riskloom.operators.history import distinct_value_gaps, group_rank, ordered_gaps
from riskloom.operators.numbering import number_rows
from riskloom.operators.reshape import attach, to_long

__all__ = ["apply_codes", "attach", "distinct_rows", "distinct_table_rows", "distinct_value_gaps",
           "fit_codes", "fit_levels", "group_rank", "number_rows", "one_hot_features",
           "ordered_gaps", "tag_orphans", "to_long"]
