"""Compression-based language identification: a text compresses best with its own language's dictionary.

Each dictionary is plain sample text, which Zstandard uses as raw content for back-references.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.rows import AliasedFrame, text_or_empty
from spendlens.llm.words import iter_values
from spendlens.plans.lookups import join_lookup
from spendlens.sources.scratch import materialize, materialize_with_stats

UNDETERMINED = "und"

# Texts are compressed in blocks of this size. Otherwise a long text would soon back-reference itself
# rather than the dictionary, and only its beginning would affect the result.
_BLOCK_BYTES = 2048

# Appended to each block. Zstandard skips matching in the last input bytes and leaves tiny inputs uncompressed.
_PADDING = bytes(48)

_LETTER = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def fit_dictionaries(
    docs: DataFrame,
    rows_per_language: int = 256,
    chars_per_row: int = 2048,
    max_sample_rows: int = 16_384,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Build a compression dictionary for each language from a bounded sample of its distinct texts.

    Samples up to ``rows_per_language`` texts per language, capped at an equal share of
    ``max_sample_rows``, and takes ``chars_per_row`` characters from the middle of each. Rows with a
    null language or no letters are ignored, and duplicates count once.
    """
    texts = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    text_hashes = materialize(texts.select("lang", "draw").distinct())
    languages = materialize_with_stats(text_hashes.groupBy("lang").count())
    if languages.row_count > max_sample_rows:
        raise ValueError(
            f"{languages.row_count} values of {lang_col} do not fit a sample of {max_sample_rows} rows"
        )
    sample_size = min(rows_per_language, max_sample_rows // max(languages.row_count, 1))

    # Hashes are uniform, so the lowest fall below a known bound. Prefiltering avoids sorting a whole language.
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * sample_size + 32
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        join_lookup(text_hashes, languages, ["lang"])
        .filter(is_candidate)
        .withColumn("rank", rank)
    )
    sampled_keys = ranked.filter(F.col("rank") <= sample_size)
    start = (
        F.greatest(F.floor((F.length("text") - chars_per_row) / 2), F.lit(0)).cast(
            "int"
        )
        + 1
    )
    excerpt = F.substring("text", start, F.lit(chars_per_row)).cast("binary")
    sample = (
        texts.join(F.broadcast(sampled_keys), ["lang", "draw"])
        .select("lang", "rank", excerpt)
        .distinct()
    )
    excerpts = {}
    for lang, _, text in sorted(sample.collect()):
        excerpts.setdefault(lang, []).append(_normalize_text(text))
    return {lang: b" ".join(parts) for lang, parts in excerpts.items()}


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return ``docs`` with ``best_lang``, its ``margin`` and ``language``, which is ``und`` below ``min_margin``.

    The margin, from 0 to 1, is the fraction of bytes that the best dictionary saves on the full text
    relative to the runner-up, or to no dictionary if there is only one language. Ties go to the first
    language by name, with margin 0.

    All rows are returned. If the text is null or has no letters, or there are no dictionaries, both
    language columns are ``und`` with margin 0. Other columns pass through unless their names collide
    with an output column. No shuffle is needed.
    """
    rows = AliasedFrame(docs, text=text_or_empty(text_col))
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        sorted(dictionaries.items())
    )

    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(broadcast_dictionaries.value, level)
        for texts in batches:
            predictions = [classifier.best(text) for text in iter_values(texts)]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
            )

    valid_text = F.when(F.col("text").rlike(_LETTER), F.col("text").cast("binary"))
    classified = rows.frame.withColumn(
        "best", F.arrow_udf(classify, "lang string, margin double")(valid_text)
    )
    lang = F.col("best.lang")
    margin = F.col("best.margin")
    accepted_lang = F.when(margin >= min_margin, lang).otherwise(UNDETERMINED)
    return rows.restore(
        classified, {"best_lang": lang, "margin": margin, "language": accepted_lang}
    )


class _Classifier:
    def __init__(self, dictionaries: Sequence[tuple[str, bytes]], level: int):
        self._languages = [lang for lang, _ in dictionaries]
        self._encoders = [
            _build_compressor(content, level) for _, content in dictionaries
        ]
        self._plain = _build_compressor(b"", level)

    def best(self, text: bytes | None) -> tuple[str, float]:
        if text is None or not self._languages:
            return UNDETERMINED, 0.0
        normalized = b" %b " % _normalize_text(text)
        sizes = [
            _compressed_size(compressor, normalized) for compressor in self._encoders
        ]
        best_size, *other_sizes = sorted(sizes)
        baseline_size = (
            other_sizes[0] if other_sizes else _compressed_size(self._plain, normalized)
        )
        return self._languages[sizes.index(best_size)], max(
            1 - best_size / baseline_size, 0.0
        )


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    # Words are short, so allow four-byte matches. Omit optional frame metadata.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = (
        zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        if content
        else None
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    blocks = (
        text[offset : offset + _BLOCK_BYTES]
        for offset in range(0, len(text), _BLOCK_BYTES)
    )
    return sum(len(compressor.compress(block + _PADDING)) for block in blocks)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and collapse each run of ASCII digits, punctuation and whitespace to one space."""
    return b" ".join(
        text.decode(errors="ignore")
        .lower()
        .encode()
        .translate(_LETTERS_ONLY_TABLE)
        .split()
    )
