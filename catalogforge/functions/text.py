"""Text cleaning and repair expressions.

Whitespace handling, tidying and damage detection are native Spark expressions.
Only two steps have no built-in equivalent: Unicode NFC and HTML entity decoding.
They run as Arrow-batched pandas UDFs, and each UDF is handed a value only on rows
that can need it (non-ASCII text, a '&'). Other rows pass NULL through
the Arrow batch and keep their value on the JVM side, so the Python cost follows
the damaged rows, not the table.
"""

from __future__ import annotations

import html
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship this module's helpers to Python workers by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as Python's str.strip() and str.split() see it: the Unicode
# White_Space set plus the four ASCII information separators.
WS_CLASS = r"[\s\x1c-\x1f]"
_LEAD_TRAIL_WS = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"
_WS_RUN = r"(?U)" + WS_CLASS + r"+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs, line breaks and no-break spaces.

    ``trim`` only removes ASCII spaces, so a Unicode-aware regex is used instead.
    """
    return F.regexp_replace(_col(c), _LEAD_TRAIL_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or NULL when nothing but white space is left."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL and for text made only of white space.

    The search stops at the first visible character, so long texts cost nothing.
    """
    return F.coalesce(~_col(c).rlike(r"(?U)[^\s\x1c-\x1f]"), F.lit(True))


def collapse_ws(c: Column | str) -> Column:
    """Strip, then replace every inner run of white space by one space."""
    return F.regexp_replace(strip_ws(c), _WS_RUN, " ")


def tidy_whitespace(c: Column | str) -> Column:
    """Normalise line breaks and spaces of free text.

    CRLF and lone CR become LF, runs of spaces and tabs become one space, three or
    more consecutive LF become two, then the value is stripped.
    """
    x = F.regexp_replace(_col(c), "\r\n", "\n")
    x = F.regexp_replace(x, "\r", "\n")
    x = F.regexp_replace(x, "[ \t]+", " ")
    x = F.regexp_replace(x, "\n{3,}", "\n\n")
    return strip_ws(x)


# --- Python helpers, vectorised over pandas Series ---------------------------------

def _mojibake_table() -> dict[str, str]:
    """Mis-decoded UTF-8 sequences and the characters they stand for.

    Built by encoding each intended character, as the damaged text was produced:
    UTF-8 bytes read as Latin-1 for most characters, read as Windows-1252 for five
    capitals whose second byte Latin-1 maps to a control character, and two
    irregular sequences seen in the catalog.
    """
    latin1_targets = "áéíóúÍñü¿¡ºª–—“”’•…·∙≤≥√∏∐−∗"
    cp1252_targets = "ÉÓÚÑÜ"
    table = {ch.encode("utf-8").decode("latin-1"): ch for ch in latin1_targets}
    table.update({ch.encode("utf-8").decode("cp1252"): ch for ch in cp1252_targets})
    table["ÃÁ"] = "Á"
    table["â\u0088\u0086"] = "Δ"
    return table


MOJIBAKE = _mojibake_table()


def _nfc_one(s: str) -> str:
    return unicodedata.normalize("NFC", s)


def _series_map(fn):
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda v: fn(v) if isinstance(v, str) else None)
    return run


_nfc_udf = pandas_udf(_series_map(_nfc_one), T.StringType())
_unescape_udf = pandas_udf(_series_map(html.unescape), T.StringType())

_NON_ASCII = r"[^\x00-\x7f]"
_HAS_U_ESCAPE = r"\\u[0-9a-fA-F]{4}"
_U_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
# The parts of a text: surrogate pairs, other escapes, and what lies between them.
_U_PARTS = rf"({_U_PAIR}|{_HAS_U_ESCAPE}|[^\\]+|\\)"
_U_DECODED = rf"^(?:{_U_PAIR}|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}})$"
# Sequences are replaced by their first character in this order, longer ones first.
_MOJIBAKE_LEADS = "ÃâÂ"


def _only_where(c: Column, needs: Column, udf) -> Column:
    """Apply ``udf`` to rows where ``needs`` holds; other rows keep their value.

    The UDF receives NULL on the other rows, so almost nothing crosses to Python.
    """
    return F.when(needs, udf(F.when(needs, c))).otherwise(c)


def nfc(c: Column | str) -> Column:
    """Unicode NFC composition (pure ASCII text is already composed)."""
    c = _col(c)
    return _only_where(c, c.rlike(_NON_ASCII), _nfc_udf)


def decode_entities(c: Column | str) -> Column:
    """Decode named (HTML5) and numeric character references once, as a browser does."""
    c = _col(c)
    return _only_where(c, c.contains("&"), _unescape_udf)


def decode_escapes(c: Column | str) -> Column:
    """Turn literal backslash-u escapes into characters, joining surrogate pairs.

    Unpaired surrogate escapes stay as written.
    """
    c = _col(c)
    parts = F.transform(F.regexp_extract_all(c, F.lit(_U_PARTS), 1), lambda p: F.when(
        p.rlike(_U_DECODED), F.decode(F.unhex(F.replace(p, F.lit("\\u"))), "UTF-16BE")).otherwise(p))
    return F.when(c.rlike(_HAS_U_ESCAPE), F.array_join(parts, "")).otherwise(c)


def fix_mojibake(c: Column | str) -> Column:
    """Replace known mis-decoded UTF-8 sequences by the characters they stand for."""
    c = fixed = _col(c)
    for damaged in sorted(MOJIBAKE, key=lambda k: (_MOJIBAKE_LEADS.index(k[0]), -len(k))):
        fixed = F.replace(fixed, F.lit(damaged), F.lit(MOJIBAKE[damaged]))
    return F.when(c.rlike(f"[{_MOJIBAKE_LEADS}]"), fixed).otherwise(c)


def normalize_unicode(c: Column | str) -> Column:
    """NFC, stripped, inner white space collapsed to one space.

    An empty value gives NULL; a value of only white space gives ''.
    """
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(collapse_ws(nfc(c)))


def repair_text(c: Column | str) -> Column:
    """Entities, then escapes, then mojibake, then whitespace tidying; NULL stays NULL."""
    return tidy_whitespace(fix_mojibake(decode_escapes(decode_entities(_col(c)))))


def damage_reason(name: Column | str, description: Column | str) -> Column:
    """'escape' and/or 'mojibake' (comma separated) for damaged text, else NULL.

    A literal backslash-u with four hex digits is an escape; the letter Ã in either
    case marks mojibake. Entities, Â and â alone are not flagged.
    """
    name, description = _col(name), _col(description)
    esc = name.rlike(_HAS_U_ESCAPE) | description.rlike(_HAS_U_ESCAPE)
    moj = name.rlike("[Ãã]") | description.rlike("[Ãã]")
    esc = F.coalesce(esc, F.lit(False))
    moj = F.coalesce(moj, F.lit(False))
    return F.nullif(F.concat_ws(",", F.when(esc, F.lit("escape")), F.when(moj, F.lit("mojibake"))),
                    F.lit(""))


# --- selections in plain SQL (DuckDB), for the tests -------------------------------------

DAMAGED_TEXT_SQL = r"""
WITH f AS (SELECT product_id,
                  COALESCE(regexp_matches(name, '\\u[0-9a-fA-F]{4}'), false)
                  OR COALESCE(regexp_matches(description, '\\u[0-9a-fA-F]{4}'), false) AS esc,
                  COALESCE(regexp_matches(name, '[Ãã]'), false)
                  OR COALESCE(regexp_matches(description, '[Ãã]'), false) AS moj
           FROM cat_products)
SELECT product_id, concat_ws(',', CASE WHEN esc THEN 'escape' END, CASE WHEN moj THEN 'mojibake' END) AS reason
FROM f WHERE esc OR moj
"""

_SQL_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
           r"\x{205f}\x{3000}]")

NORMALIZE_UNICODE_SQL = f"""
SELECT product_id, name,
       CASE WHEN name <> '' THEN regexp_replace(regexp_replace(nfc_normalize(name),
            '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '{_SQL_WS}+', ' ', 'g') END AS clean
FROM cat_products
"""
