"""Incremental versions of the history jobs over tables that arrive as files.

Each job reads a table folder as a file stream, drops re-sent rows with
Spark's streaming deduplication and keeps its per-key aggregate in Spark's
state store. The checkpoint folder records offsets and state, so a stopped
job resumes where it was without losing or double-counting rows.
"""

from riskloom.streaming.level_shares import bureau_profile_stream, previous_application_profile_stream
from riskloom.streaming.profiles import (balance_history_stream, bureau_balance_stream_dedup,
                                         credit_card_profile_stream, installment_profile_stream,
                                         pos_cash_profile_stream)

__all__ = ["balance_history_stream", "bureau_balance_stream_dedup", "bureau_profile_stream",
           "credit_card_profile_stream", "installment_profile_stream", "pos_cash_profile_stream",
           "previous_application_profile_stream"]
