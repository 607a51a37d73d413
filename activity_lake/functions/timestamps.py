"""Strict parsing of the service's `YYYY-MM-DDTHH:MM:SSZ` timestamps.

Malformed text (``""``, ``2023-02-30T07:00:00Z``, ``31/12/2022 07:00``) gives
NULL rather than failing the job, and the result does not depend on the
session time zone: the trailing ``Z`` is read as a UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_instant(c: Column | str) -> Column:
    """TIMESTAMP of a `YYYY-MM-DDTHH:MM:SSZ` text; NULL when it names no real instant."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_INSTANT_SHAPE), F.try_to_timestamp(c, F.lit(ISO_INSTANT_PATTERN))
    )


def is_utc_instant_text(c: Column | str) -> Column:
    """True when the text is a real `YYYY-MM-DDTHH:MM:SSZ` instant; never NULL."""
    return F.coalesce(parse_utc_instant(c).isNotNull(), F.lit(False))


def parse_wall_clock(c: Column | str) -> Column:
    """TIMESTAMP_NTZ of the wall-clock time written in the text, ignoring its `Z`.

    The service marks local start times with a `Z` although they are local, so
    they are kept as wall-clock values that no session zone can shift.
    """
    return F.convert_timezone(None, F.lit("UTC"), parse_utc_instant(c))
