"""Unicode normalisation, for which Spark has no built-in function."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_unicode(text: str, form: str, lower: bool = False) -> Column:
    """Convert text to the given Unicode normal form. ASCII values are already normalised and are not sent to Python.

    With ``lower``, the result is also lowercased. Non-ASCII text is lowercased in the UDF because Spark's
    built-in function depends on the JVM locale.
    """

    @F.pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        normalised = texts.astype("string[python]").str.normalize(form)
        return normalised.str.lower() if lower else normalised

    non_ascii_text = F.expr(
        f"IF(octet_length({text}) > char_length({text}), {text}, NULL)"
    )
    return F.coalesce(
        normalise(non_ascii_text), F.expr(f"lower({text})" if lower else text)
    )
