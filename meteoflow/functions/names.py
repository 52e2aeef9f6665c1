"""File names, ledger lines and place-name normal forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The Python that runs on executors is shipped with each task, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def base_name(path: Column) -> Column:
    """Part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def is_parquet_name(name: Column) -> Column:
    """Data-file test: the base name ends with '.parquet', case-sensitive."""
    return name.endswith(".parquet")


def ledger_name(line: Column) -> Column:
    """A ledger line without its trailing carriage returns."""
    return F.regexp_replace(line, "\r+$", "")


def date_folder(path: Column) -> Column:
    """First '/'-separated segment of a path that is a valid yyyy-MM-dd date, else null."""
    dates = F.filter(
        F.split(path, "/"),
        lambda s: s.rlike(r"^\d{4}-\d{2}-\d{2}$") & s.try_cast("date").isNotNull(),
    )
    return F.get(dates, 0).try_cast("date")


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().lower()


@F.pandas_udf(T.StringType())
def name_normal_form(names: pd.Series) -> pd.Series:
    """NFKC, then surrounding white space removed, then full Unicode lower case.

    Spark has no Unicode normalization function, so this small Arrow-batched helper does it;
    callers apply it to distinct names only.
    """
    return names.map(_normal_form)
