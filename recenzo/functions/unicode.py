"""Unicode normalisation, which Spark has no built-in function for.

These are Arrow-batched pandas UDFs. Callers apply them to distinct values
after an aggregation (genre headings, header labels), so Python sees each
value once, not once per catalogue row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Python tasks carry this module's code with them, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form; null stays null."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def _fold(v: str) -> str:
    decomposed = unicodedata.normalize("NFKD", v)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def strip_diacritics(values: pd.Series) -> pd.Series:
    """Letters without their combining marks (``Ž`` -> ``Z``); null stays null."""
    return values.map(lambda v: _fold(v) if isinstance(v, str) else None)
