"""Text expressions: the social-media tokenizer, search terms, sentiment words
and topic-model words.

Every function here returns a ``Column`` built only from Spark's built-in
string and array functions, so the work stays inside the JVM and whole-stage
code generation.  Three tokenisations exist on purpose and must not be
shared: tokens (search and word counts), sentiment words (a plain split on the
space character) and topic words (a regex tokenizer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker placed around protected spans before splitting.  U+FFFF is a
# Unicode non-character and does not occur in text.
_MARK = "\uffff"

# --- Tokenizer patterns -----------------------------------------------------
# Written for lower-cased text whose white space is single spaces.

# Quote and bracket runs between a word's edge and its first or last letter or
# digit; they become tokens of their own.
QUOTES_AND_BRACKETS = "['\"\u201c\u201d\u2018\u2019<>\u00ab\u00bb{}()\\[\\]]"
OPENING = "(?<![^ ])" + QUOTES_AND_BRACKETS + "+(?=[a-z0-9])"
CLOSING = "(?<=[a-z0-9])" + QUOTES_AND_BRACKETS + "+(?![^ ])"

_ENTITY = "&(?:amp|lt|gt|quot);"

# A mark belongs to a link only if more of the link follows; dots in a row and
# angle brackets never do.
_LINK_MARKS = "(?:" + _ENTITY + "|(?!\\.\\.)['\"\u201c.?!,:;])"
_LINK_TEXT = "(?:(?!" + _ENTITY + ")[^ <>'\"\u201c.?!,:;])"
_LINK_START = r"(?:https?://|www\.|[a-z0-9.-]+?\.(?:com|co\.uk|org|net|info|ca|ly)(?=\W))"

# Spans that stay whole even inside a word.  Where two could start at the same
# character, the one listed first wins.
WHOLE_SPANS = {
    # Eyes, perhaps a nose, a mouth; what can be a mouth is no nose.
    "emoticon": r"[:=;][o-]??[pdo/\\()\[\]]",
    "link": r"\b" + _LINK_START + "(?:" + _LINK_MARKS + "*+" + _LINK_TEXT + "++)*+",
    "entity": _ENTITY,
    "clock time or decimal": r"\d+[:.]\d+",
    "grouped number": r"\d+(?:,\d+)*?,\d{3}(?!,)",
    # Single letters with dots between them, up to the word's end or a closing mark.
    "initials": r"(?:\b[a-z](?:\.[a-z])+|[a-z]\.(?:[a-z]\.)+)(?![^ ?!,:;&\"\u201c])",
    "title": r"\b(?:mr|mrs|ms|dr|sr|jr|rep|sen|st)\.",
    "dashes": "-{2,}|\u2015",
    "music notes": "\u266b+",
    # Tried only where such a run starts or the last span ended, as it can't
    # begin to match further on; this keeps long runs linear.
    "inner apostrophe": r"(?:(?<![^ .,])|\G)[^ .,]+'[^ .,]+",
}
# Words in a row in which no such span can start, and which so need not be searched
# letter by letter.  They are matched together; their spaces still part them.  Java
# finds a character faster in a list of single ones than in ranges.
PLAIN_WORDS = "(?<![^ ])(?:[abcdefghijklmnopqrstuvwxyz0123456789#@_!?]++,?+(?: |\\z))++"
PROTECTED = "|".join([PLAIN_WORDS, *WHOLE_SPANS.values()])

# Word-character tokens ending in one of these suffixes split in two.
CONTRACTION = (
    "(?i)(?<![^ " + _MARK + "])(\\w+)(n't|'ve|'ll|'d|'re|'s|'m)(?![^ " + _MARK + "])"
)
# Characters Java's String.trim removes from both ends of a token.
_TRIMMED_AT_TOKEN_EDGE = (
    "(?<![^ " + _MARK + "])[\\x00-\\x1f]+|[\\x00-\\x1f]+(?![^ " + _MARK + "])"
)


def _java_trim(c: Column) -> Column:
    return F.regexp_replace(c, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def _squeeze(text: Column) -> Column:
    return _java_trim(F.regexp_replace(F.lower(text), "\\s+", " "))


def _detach(s: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(s, OPENING, "$0 "), CLOSING, " $0")


def _split_tokens(s: Column) -> Column:
    return F.array_remove(F.split(s, "[ " + _MARK + "]+"), "")


def tokenize(text: Column) -> Column:
    """Social-media tokens of ``text``, in order, repeats kept.

    Lower-cases, squeezes white space, detaches quote and bracket runs at word
    edges, keeps protected spans (emoticons, URLs, entities, numbers,
    initials, titles, separators, inner apostrophes) whole even mid-word,
    splits the rest on spaces and splits contractions.  Trailing punctuation
    stays attached: ``love!`` is one token.  A null text gives null.
    """
    s = _squeeze(text)
    s = _detach(s)
    s = F.regexp_replace(s, PROTECTED, _MARK + "$0" + _MARK)
    s = F.regexp_replace(s, CONTRACTION, "$1" + _MARK + "$2")
    s = F.regexp_replace(s, _TRIMMED_AT_TOKEN_EDGE, "")
    return _split_tokens(s)


def add_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """``df`` with ``out_col`` = ``tokenize(text_col)``, computed in stages
    so the rarer passes run only on texts holding a character they need
    (quotes or brackets, an apostrophe, a control character); each stage is
    its own projection, so no stage is evaluated twice."""
    t = "_tok"
    out = df.withColumn(t, _squeeze(F.col(text_col)))
    c = F.col(t)
    out = out.withColumn(
        t,
        F.when(c.rlike(QUOTES_AND_BRACKETS), _detach(c))
        .otherwise(c),
    )
    out = out.withColumn(t, F.regexp_replace(F.col(t), PROTECTED, _MARK + "$0" + _MARK))
    out = out.withColumn(
        t, F.when(c.contains("'"), F.regexp_replace(c, CONTRACTION, "$1" + _MARK + "$2")).otherwise(c)
    )
    out = out.withColumn(
        t, F.when(c.rlike("[\\x00-\\x1f]"), F.regexp_replace(c, _TRIMMED_AT_TOKEN_EDGE, "")).otherwise(c)
    )
    return out.withColumn(out_col, _split_tokens(F.col(t))).drop(t)


# An HTML tag or comment, removed from each token before terms are cut.  The
# tokens are joined with the marker, which a tag may not span.
HTML_TAG = "<!--[^" + _MARK + "]*?-->|</?[A-Za-z!?][^<>" + _MARK + "]*>"
# Characters a white-space split cuts on (Java's Character.isWhitespace).
WHITESPACE = (
    "[\\s\\x1c-\\x1f\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000"
    + _MARK + "]+"
)


def _decode_entities(c: Column) -> Column:
    # &amp; last, so that "&amp;lt;" decodes once to "&lt;".
    c = F.replace(c, F.lit("&lt;"), F.lit("<"))
    c = F.replace(c, F.lit("&gt;"), F.lit(">"))
    c = F.replace(c, F.lit("&quot;"), F.lit('"'))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def index_terms(tokens: Column) -> Column:
    """Searchable term set of a token array.

    Each token has HTML tags stripped and the entities ``&amp; &lt; &gt;
    &quot;`` decoded; the results are split on white space and lower-cased;
    empty pieces drop and each term appears once.  Never holds a null, so
    ``arrays_overlap`` on it is never null.
    """
    joined = F.array_join(tokens, _MARK)
    stripped = F.when(joined.contains("<"), F.regexp_replace(joined, HTML_TAG, "")).otherwise(joined)
    decoded = F.when(stripped.contains("&"), _decode_entities(stripped)).otherwise(stripped)
    pieces = F.split(F.lower(decoded), WHITESPACE)
    return F.coalesce(
        F.array_distinct(F.array_remove(pieces, "")), F.array().cast("array<string>")
    )


def sentiment_words(text: Column) -> Column:
    """Words of the lower-cased text split on the space character only, repeats
    kept: tabs and newlines do not split and punctuation stays on."""
    return F.split(F.lower(text), " ")


# The regex tokenizer of the topic model: a piece starting at an ASCII
# letter or one of @ # : ( ) ; = 8 > and running to the next white space.
TOPIC_WORD = "([@#a-zA-Z:();=8>]\\S+)"


def topic_words(text: Column) -> Column:
    """Topic-model words of ``text`` (lower-cased first), before stop words."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOPIC_WORD), 1)
