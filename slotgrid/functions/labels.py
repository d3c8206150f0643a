"""Label normalisation, so that visually equivalent labels compare equal."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_nfkc_lower(labels: pd.Series) -> pd.Series:
    return labels.map(
        lambda text: unicodedata.normalize("NFKC", text).lower(), na_action="ignore"
    )


def fold_label(label: Column) -> Column:
    """Normalise a label to lowercase Unicode NFKC, then collapse and trim whitespace.

    Spark has no built-in Unicode normalisation, so that step runs in a pandas UDF.
    """
    normalized = F.pandas_udf(_normalize_nfkc_lower, "string")(label)
    return F.trim(F.regexp_replace(normalized, r"[ \t\r\n]+", " "))
