"""Text rules: customer codes, full names and name matching keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def customer_code(customer_id, prefix: str = "AW", width: int = 8) -> Column:
    """prefix + the last `width` characters of zero padding joined to the id's digits.

    Longer ids keep their last digits, so two customers may share a code.
    """
    digits = F.concat(F.lit("0" * width), _col(customer_id).cast("string"))
    return F.concat(F.lit(prefix), F.right(digits, F.lit(width)))


def full_name(first, middle, last) -> Column:
    """first + ' ' + (middle + ' ' unless middle is NULL) + last.

    A NULL first or last name reads as empty, so it leaves its separating space;
    a NULL middle name takes its space with it.
    """
    middle_part = F.concat(_col(middle), F.lit(" "))
    return F.concat_ws("", _col(first), F.lit(" "), middle_part, _col(last))


def _fold(value):
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).casefold()
    return " ".join(unicodedata.normalize("NFKC", text).split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFKC composition, case folding, edge trimming and inner white-space collapsing."""
    return names.map(_fold)


def name_key(first, last) -> Column:
    """Matching key of a person's name: first + ' ' + last, folded; NULL if either is NULL."""
    return fold_name(F.concat(_col(first), F.lit(" "), _col(last)))
