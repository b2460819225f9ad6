"""Scalar column functions: splitting, text rendering and time conversion."""

from tidemark.functions.text import (WHITESPACE, digits_int, split_tokens, utf16_length,
                                     double_text, whole_long)
from tidemark.functions.time import (align_ms, epoch_ms_text, floor_div, micros_to_ms,
                                     ms_to_timestamp, parse_utc_seconds)

__all__ = ["WHITESPACE", "split_tokens", "utf16_length", "double_text", "digits_int",
           "whole_long", "align_ms", "epoch_ms_text", "floor_div", "micros_to_ms",
           "ms_to_timestamp", "parse_utc_seconds"]
