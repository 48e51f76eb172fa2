"""Unrolled SQL for fixed-length arrays. Spark generates code for these expressions, but interprets lambdas."""


def elementwise_array_sql(template: str, length: int) -> str:
    """Build a SQL array by expanding `template` for each index `{i}`, e.g. "sum(vector[{i}])"."""
    return f"array({', '.join(template.format(i=index) for index in range(length))})"


def elementwise_sum_sql(template: str, length: int) -> str:
    return f"({' + '.join(template.format(i=index) for index in range(length))})"
