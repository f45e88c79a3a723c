"""Remove boilerplate by deduplicating lines across documents. Uses only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import ROW_KEY, document_rows, prepare_documents
from spendlens.plans.lookups import join_lookup
from spendlens.sources.scratch import materialize

# 128 bits in total, so hash collisions are negligible even among 10**12 lines.
_LINE_HASH = ["line_hash", "line_hash_2"]


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and add ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared ignoring ASCII case and leading or trailing
    ASCII whitespace. A line of at least ``min_length`` characters that occurs in at least
    ``min_documents`` documents is kept only in the one with the largest id.

    All rows are returned. A null or empty text is one empty line. Rows that share an id count as one
    document, and null ids sort first. Other columns pass through unless their names collide with an
    output column.
    """
    rows = document_rows(docs, id_col, text_col)
    line_hashes = materialize(_hash_lines(rows.frame, min_length))
    duplicate_lines = (
        line_hashes.select(*_LINE_HASH, "doc_id")
        .distinct()
        .groupBy(_LINE_HASH)
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_positions = (
        join_lookup(line_hashes, duplicate_lines, _LINE_HASH, "inner")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(ROW_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
    annotated_docs = prepare_documents(rows.frame, dropped_positions).withColumn(
        "lines", F.split("text", "\n")
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
    )
    output_columns = {
        text_col: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return rows.restore(annotated_docs, output_columns)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash, but not the text, of each line with at least ``min_length`` characters."""
    stripped = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(string.whitespace))
    )
    return (
        docs.select(
            "doc_id", *ROW_KEY, F.posexplode(stripped).alias("position", "line")
        )
        .filter(F.length("line") >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .withColumns(
            {
                name: F.xxhash64(F.lit(seed), "line")
                for seed, name in enumerate(_LINE_HASH)
            }
        )
        .drop("line")
    )


def _ascii_lower(text: Column) -> Column:
    # ``lower`` is many times faster than ``translate``, but would also lowercase non-ASCII letters.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
