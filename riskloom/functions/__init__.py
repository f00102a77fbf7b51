"""Column expressions: guarded ratios, flags, missing tokens, formatting, names."""

from riskloom.functions.columns import (MISSING_TOKENS, future_flag, is_missing_token,
                                        nan_to_null, null_missing_tokens, open_flag, ratio,
                                        status_text, zero_fill)

__all__ = ["MISSING_TOKENS", "future_flag", "is_missing_token",
           "nan_to_null", "null_missing_tokens", "open_flag", "ratio",
            "status_text", "zero_fill"]
