"""Resource path helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_path_segment(path: Column) -> Column:
    """Instance name of an Azure resource path: its last '/'-separated segment.

    Trailing slashes are ignored, so 'a/b/' gives 'b'; '' stays ''; a path of only
    slashes gives NULL, as does NULL.
    """
    trimmed = F.regexp_replace(path, r"/+$", "")
    return F.when(path == "", F.lit("")).otherwise(F.nullif(F.substring_index(trimmed, "/", -1), F.lit("")))
