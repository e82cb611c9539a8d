"""Fragments of reference SQL (DuckDB dialect) shared by the jobs' test queries."""


def avg_half_up_sql(col: str) -> str:
    """Exact average of a DECIMAL(.,2) column rounded half away from zero, as DECIMAL(14,2).

    Works in integer hundredths, because DuckDB divides decimals as doubles.
    """
    s = f"CAST(SUM({col}) * 100 AS HUGEINT)"
    n = f"COUNT({col})"
    return (
        f"CAST(CAST(CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {s} >= 0 THEN ({s} * 2 + {n}) // (2 * {n}) "
        f"ELSE -((-{s} * 2 + {n}) // (2 * {n})) END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))"
    )
