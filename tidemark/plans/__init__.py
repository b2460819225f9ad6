"""Plans for order-dependent operators that stay parallel under skew."""

from tidemark.plans.scan import (BUCKET, Agg, OrderedInput, neighbors, order_input,
                                 prefix_scan, row_numbers)

__all__ = ["BUCKET", "Agg", "OrderedInput", "order_input", "prefix_scan", "row_numbers",
           "neighbors"]
