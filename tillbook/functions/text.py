"""String helpers for formatting, normalising and escaping store labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, column

_WORD_START = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])"
# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def replace_text(
    text: ColumnOrName, replacements: Mapping[str, str | Column]
) -> Column:
    """Apply literal replacements in order."""
    result = column(text)
    for old, new in replacements.items():
        result = F.replace(result, F.lit(old), F.lit(new))
    return result


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use inside an HTML element."""
    return replace_text(text, _HTML_ENTITIES)


def title_case(label: ColumnOrName) -> Column:
    """Capitalise each alphanumeric word. Unlike ``initcap``, this includes words after a hyphen."""
    words = F.split(F.lower(label), _WORD_START)
    capitalised = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(capitalised, "")


def normalize_label(label: ColumnOrName) -> Column:
    """Normalise a label's case, spacing and accents. ``Ñ`` is a distinct letter and is preserved."""
    unaccented = F.translate(F.upper(label), "ÁÉÍÓÚÜ", "AEIOUU")
    return F.regexp_replace(F.trim(unaccented), " +", " ")
