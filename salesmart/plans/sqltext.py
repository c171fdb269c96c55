"""Helpers that spell the shared rules in DuckDB SQL, for the SQL statements of results.

Each query that can be stated in SQL carries its statement as a module constant
next to its DataFrame code; the statements read the raw tables by their names.
"""

CURRENT_ORDERS = (
    "o AS (SELECT * FROM order_header "
    "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC) = 1)"
)
DISTINCT_LINES = "l AS (SELECT DISTINCT * FROM order_line)"
DISTINCT_COSTS = "ch AS (SELECT DISTINCT * FROM cost_history)"


def r2(expr: str, scale: int = 2) -> str:
    """Round a decimal half away from zero to `scale` places, as decimal(38, scale)."""
    return f"CAST(round({expr}, {scale}) AS DECIMAL(38,{scale}))"


def ratio(n: str, d: str, factor: int = 100, scale: int = 2) -> str:
    """factor × n / d rounded half away from zero, exactly, with 128-bit integers."""
    big_n = f"CAST(({n}) * 1000000 AS HUGEINT)"
    big_d = f"CAST(({d}) * 1000000 AS HUGEINT)"
    h = f"((2 * {factor} * {10 ** scale} * abs({big_n}) + abs({big_d})) // (2 * abs({big_d})))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CAST((CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL "
            f"WHEN (({n}) < 0) <> (({d}) < 0) THEN -{h} ELSE {h} END) * {unit} AS DECIMAL(38,{scale}))")


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
