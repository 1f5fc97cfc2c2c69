"""Prefix join between texts and search terms.

Using ``startswith`` as a join condition compares every term with every text. Instead, each text is
expanded into a few stems (prefixes of doubling length), which are used to look up candidate term
lengths. The text is then equi-joined on the full term. Terms and texts may be of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import lookup_join


def prefix_join(
    terms: DataFrame,
    term_col: str,
    texts: DataFrame,
    text_col: str,
    min_length: int = 1,
) -> DataFrame:
    """Return each row of ``texts`` once per distinct ``term_col`` value that is a prefix of its ``text_col``.

    Terms shorter than ``min_length`` are ignored.
    """

    def doublings_sql(column: str) -> str:
        return f"length(bin(length({column}) DIV {min_length:d})) - 1"

    terms = (
        terms.select(term_col)
        .filter(f"length({term_col}) >= {min_length:d}")
        .distinct()
    )
    # A stem is more than half as long as its terms, which bounds the size of the collected set of lengths.
    term_stems = terms.groupBy(
        F.expr(
            f"left({term_col}, shiftleft({min_length:d}, {doublings_sql(term_col)})) AS _stem"
        )
    ).agg(F.expr(f"collect_set(length({term_col})) AS _lengths"))
    text_stems = (
        texts.filter(f"length({text_col}) >= {min_length:d}")
        .selectExpr(
            "*", f"explode(sequence(0, {doublings_sql(text_col)})) AS _doublings"
        )
        .selectExpr(
            *texts.columns,
            f"left({text_col}, shiftleft({min_length:d}, _doublings)) AS _stem",
        )
    )
    candidates = (
        lookup_join(text_stems, term_stems, "_stem", "inner")
        .selectExpr(*texts.columns, "explode(_lengths) AS _length")
        .filter(f"_length <= length({text_col})")
        .selectExpr(f"left({text_col}, _length) AS {term_col}", *texts.columns)
    )
    return lookup_join(candidates, terms, term_col, "semi")
