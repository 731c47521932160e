"""Builders for SQL array expressions that run in near-linear time on very long texts."""


def let(body: str, /, **bindings: str) -> str:
    """Bind each name in `body` to an expression that is evaluated once. Bindings may reference earlier ones.

    A column is not a substitute: the optimizer may inline it into a lambda, re-evaluating it for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, op_template: str) -> str:
    """Build an inclusive prefix scan of an array by recursive doubling, for an associative operator like `{} + {}`."""
    left_operand = "run_so_far[run_at - shiftleft(1, run_pass)]"
    combined = f"if(run_at < shiftleft(1, run_pass), run_value, {op_template.format(left_operand, 'run_value')})"
    passes = "sequence(0, cast(log2(greatest(size(run_values), 1)) AS int))"
    merge_lambda = f"(run_so_far, run_pass) -> transform(run_so_far, (run_value, run_at) -> {combined})"
    return let(
        f"aggregate({passes}, run_values, {merge_lambda})", run_values=array_expr
    )


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
