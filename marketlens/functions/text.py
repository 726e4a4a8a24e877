"""Text keys for matching free-text names.

Spark has no Unicode normalisation function, so city keys are computed in an
Arrow-batched pandas UDF. Callers apply it to the distinct spellings only and
join the keys back, which keeps the Python work proportional to the number of
spellings rather than to the number of rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalize_name(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, trim and
    collapse inner white space to one blank."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.lower().strip())


def _make_name_key_udf():
    # Built inside a function so the UDF is shipped to Python workers by
    # value and runs without the package installed on the executors.
    def keys(values: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")

        def one(text):
            if text is None:
                return None
            decomposed = _ud.normalize("NFKD", text)
            stripped = "".join(ch for ch in decomposed if not _ud.combining(ch))
            return spaces.sub(" ", stripped.lower().strip())

        return values.map(one)

    return F.pandas_udf(keys, StringType())


def name_key(col: Column) -> Column:
    """Column of :func:`normalize_name` keys (a pandas UDF; apply to distinct values)."""
    return _make_name_key_udf()(col)
