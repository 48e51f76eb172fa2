"""Structured Streaming versions of the batch jobs.

Rows may arrive out of order and arbitrarily late, and none may be dropped. The jobs therefore use no watermarks,
and their results are independent of micro-batch boundaries.
"""
