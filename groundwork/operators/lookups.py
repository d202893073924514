"""Name and account lookups: zone names to ids, people to logins to accounts.

Lookups are joins against tables reduced to one row per lookup key (the smallest id), so a
repeated name or login resolves the same way on every run and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of the municipal logins.
LOGIN_PREFIX = "MUNI_"

# Surrounding white space, Unicode-aware.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column | str) -> Column:
    """Remove surrounding white space (any Unicode white space)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _SURROUNDING_SPACE, "")


def login_of(first: Column | str, last: Column | str, prefix: str = LOGIN_PREFIX) -> Column:
    """prefix + first + '.' + last, names stripped and lower-cased; null when a name is null."""
    return F.concat(F.lit(prefix), F.lower(strip(first)), F.lit("."), F.lower(strip(last)))


def format_user_names(people: DataFrame, prefix: str = LOGIN_PREFIX,
                      first_col: str = "first_name", last_col: str = "last_name") -> DataFrame:
    """Add the login ``user_name`` built from each person's names."""
    return people.withColumn("user_name", login_of(first_col, last_col, prefix))


def accounts_by_login(users: DataFrame) -> DataFrame:
    """One row per non-null login with the smallest account id (string order)."""
    return (users.filter(F.col("user_name").isNotNull())
                 .groupBy("user_name").agg(F.min("id").alias("user_id")))


def resolve_user_ids(people: DataFrame, users: DataFrame, prefix: str = LOGIN_PREFIX,
                     first_col: str = "first_name", last_col: str = "last_name") -> DataFrame:
    """Add ``user_name`` (the login) and ``user_id``, null when no account has that login.

    Logins match exactly, case included. The account table is reduced to one row per login
    before the join, so the join never multiplies people rows.
    """
    named = format_user_names(people, prefix, first_col, last_col)
    acc = accounts_by_login(users).withColumnRenamed("user_name", "_login")
    return (named.join(acc, named["user_name"] == acc["_login"], "left").drop("_login"))


def zone_ids_by_name(zones: DataFrame) -> DataFrame:
    """One row per non-null zone name with the smallest zone id."""
    return (zones.filter(F.col("naam").isNotNull())
                 .groupBy("naam").agg(F.min("id").alias("project_id")))


def lookup_project_ids(names: DataFrame, zones: DataFrame, name_col: str = "naam") -> DataFrame:
    """Add ``project_id``: the smallest id of a zone with exactly that name; null if none."""
    ids = zone_ids_by_name(zones).withColumnRenamed("naam", "_zname")
    return names.join(ids, names[name_col] == ids["_zname"], "left").drop("_zname")


def list_project_ids(zones: DataFrame) -> DataFrame:
    """Every zone id."""
    return zones.select("id")


# Modes of the screening prompt.
MODES = ("input", "analyze")


def normalize_mode(mode: Column | str) -> Column:
    """Mode stripped and lower-cased when that gives a known mode, else null."""
    m = F.lower(strip(mode))
    return F.when(m.isin(*MODES), m)


def resolve_requests(requests: DataFrame, zones: DataFrame, users: DataFrame,
                     prefix: str = LOGIN_PREFIX) -> DataFrame:
    """Per request: the normalised mode, the zone id of its name and the requester's account."""
    with_zone = lookup_project_ids(requests, zones)
    resolved = resolve_user_ids(with_zone, users, prefix)
    return resolved.withColumn("mode_norm", normalize_mode("mode"))
