"""Shared pieces of the DuckDB reference SQL kept beside each job.

The reference SQL states, independently of Spark, what a job returns; tests
run it with DuckDB over the same Parquet tables (registered as views named
after the tables) and compare.  Rounding uses ``round_even`` on the ratio,
which is exact for report-sized totals.
"""


def window_start(col: str = '"timestamp"', step_us: int = 21_600_000_000) -> str:
    return f"to_timestamp((epoch_us({col}) - epoch_us({col}) % {step_us}) / 1000000)"


def window_end(col: str = '"timestamp"', step_us: int = 21_600_000_000) -> str:
    return f"to_timestamp((epoch_us({col}) - epoch_us({col}) % {step_us} + {step_us}) / 1000000)"


def pct(part: str, total: str) -> str:
    return (f"CASE WHEN {total} > 0 THEN round_even({part} * 10000.0 / {total}, 0) / 100.0 "
            f"ELSE 0.0 END")


WS = window_start()
WE = window_end()
