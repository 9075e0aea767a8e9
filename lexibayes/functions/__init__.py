"""Column expressions shared by the operators."""

from lexibayes.functions.text import (
    as_text,
    line_array,
    line_term_array,
    path_segment,
    split_bucket,
    token_array,
)

__all__ = ["as_text", "line_array", "line_term_array", "path_segment", "split_bucket", "token_array"]
