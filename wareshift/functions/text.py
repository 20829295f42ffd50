"""Text comparison rules.

Names are compared the way the source database compared them: trailing
spaces (U+0020 only) are ignored and case is ignored.  Spark's ``rtrim``
removes exactly U+0020, so a trailing tab still counts as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_trailing(c) -> Column:
    return F.rtrim(_col(c))


def fold(c) -> Column:
    """Comparison form of a name: trailing spaces removed, Unicode case folding.

    Lower, upper and lower case in turn bring together what folds alike (long s
    and s, micro sign and mu, ligatures and their letters, sharp s and "ss").
    Two letters need help: the dotless i, whose capital is a plain I, sits out
    the upper case as a character without case, and the final sigma becomes a
    sigma.
    """
    upper = F.upper(F.translate(F.lower(F.rtrim(_col(c))), "ı", "\ue000"))
    return F.translate(F.lower(F.translate(upper, "\ue000", "ı")), "ς", "σ")


def is_blank(c) -> Column:
    """Present but empty once trailing spaces are removed (NULL stays NULL)."""
    return F.length(F.rtrim(_col(c))) == 0


def norm_user(c) -> Column:
    return F.lower(F.rtrim(_col(c)))


def norm_action(c) -> Column:
    """Action keyword: surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def norm_name(c) -> Column:
    """Object and schema names in policies: surrounding spaces removed, lower case."""
    return F.lower(F.trim(_col(c)))
