"""Version selection: the latest version of each document, and status filters.

``latest_version`` keeps every row whose version columns equal its group's
maxima.  It is written as a grouped ``max`` (partially aggregated on the map
side, so a document holding a large share of the rows sends one row per map
task) followed by a left-semi join on (group, version).  Only the rows that
carry a group's latest version meet in one join partition, and adaptive
execution splits such a partition when it is skewed, or broadcasts the
maxima when they turn out small.  A window over the group would instead move
every row of a hot document into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdesk.functions.convert import norm_text


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_version(
    df: DataFrame,
    group: Sequence[Column | str],
    versions: Sequence[Column | str],
) -> DataFrame:
    """Rows whose every version column equals its group's maximum.

    Rows with a NULL group part or a NULL version are dropped, ties are all
    kept and repeated rows stay repeated.  Several version columns are
    maximised independently, so a group may keep no row at all.  With no
    version columns every row with a non-NULL group is kept.
    """
    g = [c.alias(f"__grp{i}") for i, c in enumerate(_as_cols(group))]
    v = [c.alias(f"__ver{i}") for i, c in enumerate(_as_cols(versions))]
    gn = [f"__grp{i}" for i in range(len(g))]
    vn = [f"__ver{i}" for i in range(len(v))]
    tagged = df.select("*", *g, *v)
    cond = F.lit(True)
    for name in gn + vn:
        cond = cond & F.col(name).isNotNull()
    tagged = tagged.filter(cond)
    if not vn:
        return tagged.drop(*gn)
    maxima = tagged.groupBy(*gn).agg(*[F.max(n).alias(n) for n in vn])
    return tagged.join(maxima, gn + vn, "left_semi").drop(*gn, *vn)


def version_maxima(
    df: DataFrame,
    group: Sequence[Column | str],
    versions: Sequence[Column | str],
    group_names: Sequence[str] | None = None,
    version_names: Sequence[str] | None = None,
    count_name: str = "rows",
) -> DataFrame:
    """Independent maximum of each version column per group, with row counts.

    Rows with a NULL group part or NULL version are left out, as they take
    no part in the version pick.
    """
    gcols = _as_cols(group)
    vcols = _as_cols(versions)
    gnames = list(group_names or [f"group{i}" for i in range(len(gcols))])
    vnames = list(version_names or [f"max_version{i}" for i in range(len(vcols))])
    tagged = df.select(*[c.alias(n) for c, n in zip(gcols, gnames)],
                       *[c.alias(f"__v{i}") for i, c in enumerate(vcols)])
    cond = F.lit(True)
    for name in gnames + [f"__v{i}" for i in range(len(vcols))]:
        cond = cond & F.col(name).isNotNull()
    return tagged.filter(cond).groupBy(*gnames).agg(
        *[F.max(f"__v{i}").alias(n) for i, n in enumerate(vnames)],
        F.count(F.lit(1)).alias(count_name),
    )


def is_excluded_status(c: Column | str, values: Sequence[str],
                       case_sensitive: bool = False) -> Column:
    """True for a status that excludes the row: NULL, or one of ``values``.

    Comparison ignores trailing spaces and, by default, case; an empty
    status does not exclude.
    """
    c = F.col(c) if isinstance(c, str) else c
    wanted = [v.rstrip() if case_sensitive else v.rstrip().lower() for v in values]
    return c.isNull() | norm_text(c, case_sensitive).isin(wanted)


def exclude_status(df: DataFrame, column: str, values: Sequence[str],
                   case_sensitive: bool = False) -> DataFrame:
    """Drop rows whose status is NULL or one of ``values`` (spoiled documents)."""
    if not values:
        return df
    return df.filter(~is_excluded_status(F.col(f"`{column}`"), values, case_sensitive))
