"""Helpers for passing input columns through an operator and joining its results back to the input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.plans.lookups import fits_broadcast
from spendlens.sources.scratch import Measured, materialize_with_stats

# Composite join key. Distinguishes documents with null or duplicate ids, and copies of a text under different ids.
ROW_KEY = ["id_hash", "text_hash"]


class AliasedFrame:
    """A DataFrame whose input columns are temporarily aliased to avoid name collisions with working columns."""

    def __init__(self, table: DataFrame, **working_cols: Column):
        self._names = table.columns
        self._given = [f"_given_{index}" for index in range(len(self._names))]
        self.frame = table.select("*", *working_cols.values()).toDF(
            *self._given, *working_cols
        )

    def restore(
        self, df: DataFrame, result_cols: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the input columns from ``df`` and append ``result_cols``, replacing any input of the same name."""
        pending = {
            name.lower(): (name, column) for name, column in (result_cols or {}).items()
        }
        input_cols = [
            pending.pop(name.lower(), (name, F.col(alias)))
            for name, alias in zip(self._names, self._given)
        ]
        names, columns = zip(*input_cols, *pending.values())
        # Rename after the ``select``; otherwise a result expression could resolve to a restored lateral column alias.
        return df.select(*columns).toDF(*names)


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its column, for returning working columns as results without renaming them."""
    return {name: F.col(name) for name in names}


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_rows(docs: DataFrame, id_col: str, text_col: str) -> AliasedFrame:
    """Wrap ``docs`` and add the working columns ``doc_id``, ``text`` (never null) and ``ROW_KEY``."""
    text = text_or_empty(text_col)
    return AliasedFrame(
        docs,
        doc_id=F.col(id_col),
        text=text,
        id_hash=F.xxhash64(id_col),
        text_hash=F.xxhash64(text),
    )


def prepare_documents(
    docs: DataFrame, results: DataFrame | Measured, how: str = "left"
) -> DataFrame:
    """Join ``docs`` on ``ROW_KEY`` to ``results``, which must have at most one row per key.

    If ``results`` is small enough, it is broadcast to avoid shuffling the document text. Otherwise the
    documents are shuffled once, evenly across partitions.
    """
    materialized = (
        results if isinstance(results, Measured) else materialize_with_stats(results)
    )
    return docs.join(
        (
            F.broadcast(materialized.frame)
            if fits_broadcast(materialized)
            else materialized.frame
        ),
        ROW_KEY,
        how,
    )
