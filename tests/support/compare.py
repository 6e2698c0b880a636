"""Helpers for inspecting DataFrames and comparing them regardless of row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _sort_rows(rows: list[tuple], is_float: list[bool]) -> list[tuple]:
    """Sort rows by the non-float columns first, so floating-point error cannot change the order."""
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats within ``tolerance``."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else list(map(tuple, data))
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    is_float = [
        any(isinstance(v, float) for v in column)
        for column in zip(*actual, strict=True)
    ]
    for actual_row, expected_row in zip(
        _sort_rows(actual, is_float), _sort_rows(expected, is_float), strict=True
    ):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"
