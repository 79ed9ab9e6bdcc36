"""Row-level branch scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_to_branches(df: DataFrame, grants: DataFrame, user: str, branch_col: str) -> DataFrame:
    """Rows of the branches granted to ``user``; all rows for an admin or a ``*`` grant.

    ``grants`` has ``user``, ``branch`` (a code as text, or ``*``) and
    ``is_admin``. A user without grants sees no rows. The grants are a
    small table broadcast into a semi join; the admin test is an EXISTS
    subquery, so nothing is collected.
    """
    mine = grants.where(F.col("user") == user)
    sees_all = mine.where(F.coalesce(F.col("is_admin"), F.lit(False)) | (F.col("branch") == "*")).exists()
    allowed = mine.where(F.col("branch").isNotNull() & (F.col("branch") != "*")).select(
        F.col("branch").cast("int").alias("_granted")).distinct()
    scoped = df.join(F.broadcast(allowed), df[branch_col] == F.col("_granted"), "left_semi")
    return df.where(sees_all).unionByName(scoped.where(~sees_all))
