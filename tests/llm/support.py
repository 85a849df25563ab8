"""Test helpers for the corpus operators."""

from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "id draw chars sketch node row band words at gram label tokens group block turn weight load "
    "part content payload original shard vector secrets pii toxicity passages _passages _more "
    "_group _plan _spans _salt _salts"
).split() + ["odd name.with dot"]


def with_clashing_columns(df):
    existing_cols = set(df.columns)
    return df.withColumns(
        {name: F.lit("own") for name in CLASHING_COLUMNS if name not in existing_cols}
    )


def preserves_clashing_columns(df, but=()):
    """Return whether the first row's clashing columns are unchanged, ignoring those in ``but``."""
    row = df.first()
    return all(row[name] == "own" for name in CLASHING_COLUMNS if name not in but)


def collect_column(df, column):
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
