"""Account name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_of(username: Column) -> Column:
    r"""The account behind a spelling: ``CORP\Ann`` and ``ann@corp.example`` are both ``ann``."""
    account_name = F.substring_index(F.substring_index(username, "\\", -1), "@", 1)
    # With the default collation, lower() depends on the JVM locale for non-ASCII names.
    return F.lower(F.collate(account_name, "UNICODE")).cast("binary").cast("string")
