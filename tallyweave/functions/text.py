"""Split text into lines and words."""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, regexp_extract_all, split, when

# Only space, tab, LF, CR and form feed delimit words. Punctuation and other whitespace are part of a word.
WORD = r"[^ \t\n\r\f]+"
LINE_BREAK = r"\r\n|\r|\n"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_into_words(text: Column) -> Column:
    """Split `text` into non-empty words, preserving their order."""
    return regexp_extract_all(text, lit(WORD), 0)


def split_into_lines(text: Column) -> Column:
    """Split `text` into lines on CRLF, CR or LF."""
    return when(
        text.contains("\n") | text.contains("\r"), split(text, LINE_BREAK)
    ).otherwise(array(text))
