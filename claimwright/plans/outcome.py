"""Result type for data quality checks that ran to completion, whether they passed or failed."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row

from claimwright.operators.frames import create_small_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Checked:
    """Results of a fixed set of checks. ``failures`` holds the rows with status FAIL."""

    results: DataFrame
    failures: list[Row]

    @property
    def passed(self) -> bool:
        return not self.failures

    @classmethod
    def evaluate(cls, label: str, checks: DataFrame) -> Self:
        """Collect a DataFrame with one row per check and log any failures."""
        rows = checks.collect()
        failures = [row for row in rows if row.status == "FAIL"]
        if failures:
            log.warning(
                "%s failed %d of %d checks: %s",
                label,
                len(failures),
                len(rows),
                list(map(tuple, failures)),
            )
        return cls(create_small_df(checks.sparkSession, rows, checks.schema), failures)
