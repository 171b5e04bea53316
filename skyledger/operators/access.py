"""Row-level access: a role sees the rows whose continent it has been granted."""

from pyspark.sql import DataFrame, functions as F

ADMIN_ROLES = ("ACCOUNTADMIN",)


def granted_continents(grants: DataFrame, role: str) -> DataFrame:
    """The distinct non-NULL continents granted to ``role`` (exact, case-sensitive)."""
    return (grants.where((F.col("role_name") == F.lit(role))
                         & F.col("continent_access").isNotNull())
            .select("continent_access").distinct())


def visible_to(df: DataFrame, continent_col: str, grants: DataFrame, role: str,
               admin_roles=ADMIN_ROLES) -> DataFrame:
    """Rows of ``df`` that ``role`` may read.

    An administrator role reads everything. Any other role reads a row when its
    continent is not NULL and equals one of its grants; repeated grants add nothing
    (a semi join) and NULL grants match nothing. The grant list is tiny, so Spark
    broadcasts it after measuring it and the filter adds no shuffle of ``df``.
    """
    if role in admin_roles:
        return df
    allowed = granted_continents(grants, role)
    return df.join(allowed, df[continent_col] == allowed["continent_access"], "left_semi")

