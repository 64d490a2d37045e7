"""Data-quality gate: rule errors as data, then fail or quarantine.

Every cleaning step reports a broken rule as an entry 'rule=raw value' in an
``errors`` array column instead of raising inside a task. ``enforce_rules``
then either stops the job on the first rejected row (the default) or splits
the table into accepted and rejected rows, so that one bad value need not
kill a large job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_entry(rule: str, failed: Column, raw: Column) -> Column:
    """'rule=value' when the rule failed, else NULL."""
    return F.when(failed, F.concat(F.lit(rule + "="), F.coalesce(raw.cast("string"), F.lit(""))))


def collect_errors(*entries: Column) -> Column:
    """Sorted array of the non-NULL entries (empty when every rule held)."""
    return F.array_sort(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def enforce_rules(df: DataFrame, on_error: str = "fail", errors_col: str = "errors",
                  label: str = "row"):
    """Apply the gate.

    on_error='fail' returns the accepted rows and raises at run time on the
    first row with errors (the check sits in a filter, so it cannot be
    optimised away). on_error='quarantine' returns (accepted, rejected).
    """
    errors = F.col(errors_col)
    if on_error == "fail":
        check = F.when(F.size(errors) > 0, F.raise_error(
            F.concat(F.lit(f"{label} breaks a cleaning rule: "), F.array_join(errors, ", "))
        )).otherwise(F.lit(True))
        return df.where(check.cast("boolean")).drop(errors_col)
    if on_error == "quarantine":
        accepted = df.where(F.size(errors) == 0).drop(errors_col)
        rejected = df.where(F.size(errors) > 0)
        return accepted, rejected
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
