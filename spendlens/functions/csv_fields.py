"""Column expressions that parse a line of text according to a CSV format.

Fields are split on the delimiter and trimmed of surrounding spaces and tabs. A field that starts
with the quote character extends to its closing quote, and quotes inside it are escaped by doubling.

Spark's CSV reader silently repairs unclosed quotes and text after a closing quote, and only validates
the columns that a query reads. Audits need to detect these malformed lines, so they are parsed here.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from spendlens.functions.money import to_decimal
from spendlens.schemas import Field


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options. Values in ``null_tokens`` are parsed as null, whether quoted or not."""

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 1
    null_tokens: tuple[str, ...] = ("NULL", "null", "")

    def __post_init__(self):
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.quote in f"{self.delimiter} \t"
        ):
            raise ValueError(
                "delimiter and quote must be two different characters, and the quote not a blank"
            )
        if self.header_lines < 0:
            raise ValueError("the number of header lines cannot be negative")

    def is_data_line(self, line_no: Column, line: Column) -> Column:
        """Check that the line is neither a header nor blank. A line with a null ``line_no`` is never a header."""
        return ~line_no.between(1, self.header_lines).eqNullSafe(True) & line.rlike(
            f"[^{self._padding}]"
        )

    def split_fields(self, line: Column, field_count: int) -> Column:
        """Split a line into trimmed raw fields, or return null if the quoting or field count is invalid.

        An empty field is appended as a sentinel. Malformed quoting consumes the rest of the line, sentinel included.
        """
        delimiter = _escape_regex(self.delimiter)
        quote = _escape_regex(self.quote)
        padding = self._padding
        # No group here can backtrack, so long lines cannot overflow the stack.
        quoted = f"(?:{quote}[^{quote}]*+{quote})++"
        malformed_tail = f"{quote}.*"
        unquoted = f"[^{delimiter}]*[^{delimiter}{padding}]|"
        pattern = f"(?s)[{padding}]*+({quoted}|{malformed_tail}|{unquoted})[{padding}]*+{delimiter}"
        fields = F.regexp_extract_all(
            F.concat(line, F.lit(2 * self.delimiter)), F.lit(pattern), 1
        )
        return F.when(
            (F.size(fields) == field_count + 1) & (F.get(fields, field_count) == ""),
            fields,
        )

    def field_text(self, field: Column) -> Column:
        """Unquote a field returned by ``split_fields``, converting null tokens to null."""
        quote = self.quote
        quoted_tokens = [
            quote + token.replace(quote, 2 * quote) + quote
            for token in self.null_tokens
        ]
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit(2 * quote), F.lit(quote)
        )
        return (
            F.when(field.isin(*self.null_tokens, *quoted_tokens), None)
            .when(field.startswith(quote), unquoted)
            .otherwise(field)
        )

    @property
    def _padding(self) -> str:
        return _escape_regex(" \t".replace(self.delimiter, ""))


STANDARD_CSV = CsvFormat()


def cast_field(text: Column, field: Field) -> Column:
    """Cast text to the field's declared type. Invalid or out-of-range numbers become null."""
    if isinstance(field.data_type, StringType):
        return text
    if isinstance(field.data_type, DecimalType):
        return to_decimal(text)
    if isinstance(field.data_type, IntegralType):
        digits = rf"0*\d{{1,{field.width}}}" if field.width else r"\d++"
        return F.when(
            text.rlike(rf"^ *+[+-]?{digits} *+\z"), text.try_cast(field.data_type)
        )
    raise TypeError(
        f"CSV column {field.name} cannot be read as {field.data_type.simpleString()}"
    )


def _escape_regex(chars: str) -> str:
    """Escape characters so that they match literally, inside or outside a regex character class."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in chars)
