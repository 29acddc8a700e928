"""Unicode-aware text cleaning.

Spark's ``trim`` removes only ASCII spaces and its ``\\s`` does not match the no-break space, but typed and
pasted answers can contain any kind of whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName, as_column

# Unicode whitespace and the four ASCII separators; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Tokens that represent a missing value in input CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DIGEST_LENGTH = 64


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapsed(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    text = as_column(text)
    # Fast path: checking for single-spaced printable ASCII takes a third of the time of the regex replace.
    is_clean_ascii = text.rlike(r"\A[ -~]*\z") & ~text.contains("  ")
    return F.trim(
        F.when(is_clean_ascii, text).otherwise(
            F.regexp_replace(text, WHITE_SPACE_CLASS + "+", " ")
        )
    )


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text is non-blank. Null input returns null, so a filter drops both blanks and nulls."""
    return ~as_column(text).rlike(rf"\A{WHITE_SPACE_CLASS}*\z")


def normalized_name(name: ColumnOrName) -> Column:
    """Normalize a name for comparison by uppercasing it and collapsing whitespace."""
    return F.upper(collapsed(name))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase runs of letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def text_key(text: ColumnOrName) -> Column:
    """Return a key of at most 64 bytes: the text itself if shorter than that, otherwise its SHA-256 digest.

    Only digests are exactly 64 bytes long, so hashed and unhashed keys never collide.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, as_column(text)).otherwise(
        F.sha2(text, 256)
    )


def is_missing_token(cell: ColumnOrName) -> Column:
    """Check whether a cell exactly matches one of ``MISSING_TOKENS``."""
    return as_column(cell).isin(*MISSING_TOKENS)


def null_if_missing(cell: ColumnOrName) -> Column:
    """Replace missing-value tokens with null."""
    # Fast path: most cells are a single digit, and no missing-value token is one byte long.
    return F.when(
        (F.octet_length(as_column(cell)) == 1) | ~is_missing_token(cell),
        as_column(cell),
    )
