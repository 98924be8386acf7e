"""Match sheets: every published version, and the current one per match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crease.operators.common import latest_per_key


def current_sheets(match_info: DataFrame, *columns: str) -> DataFrame:
    """One row per ``match_id``: its sheet with the highest revision.

    Sheets equal in ``match_id`` and ``revision`` are exact copies, so which
    copy wins does not matter. Naming ``columns`` keeps only those (with
    ``match_id`` and ``revision``), so only they are read; by default the
    whole sheet is kept.
    """
    return latest_per_key(match_info, "match_id", "revision", list(columns) or None)
