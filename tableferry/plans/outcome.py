"""Job failure handling: the report is always written before a job raises."""

import logging
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tableferry.sources.workspace import Folder

OnFailure = Literal["raise", "report"]

logger = logging.getLogger("tableferry")


class PairsFailed(RuntimeError):
    """Raised when some pairs were not copied or failed validation.

    ``failures`` holds their report rows. The full report is stored in ``folder``.
    """

    def __init__(self, message: str, failures: DataFrame, folder: Folder):
        super().__init__(f"{message}; see {folder.path}")
        self.failures = failures
        self.folder = folder


def raise_on_failures(
    failures: DataFrame, reason: str, folder: Folder, on_failure: OnFailure
) -> None:
    """Raise ``PairsFailed`` if ``failures`` has a ``pair_id`` and ``on_failure`` isn't "report"."""
    if on_failure == "report":
        return
    n_failed, first_pair_id = failures.agg(
        count_distinct("pair_id"), F.min("pair_id")
    ).first()
    if n_failed:
        raise PairsFailed(
            f"{n_failed} pair(s) {reason}, the first being {first_pair_id}",
            failures,
            folder,
        )
