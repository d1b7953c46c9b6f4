"""String normalization for IDs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalize_key(value: Column | str) -> Column:
    """Trim an ID and uppercase its ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(value), string.ascii_lowercase, string.ascii_uppercase)
