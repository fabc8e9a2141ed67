r"""Line-first cleaning of web text: drop bad lines, then reject documents that lost too much.

A word is a run of characters other than space and U+0009 to U+000D.
Everything here is built from SQL functions, so a text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import read_table

SYMBOLS = "#*$%&|<>"
SPACE = r"[ \x09-\x0D]"
#: Phrases of page furniture.  A line of at most BOILERPLATE_CHARS characters is dropped if they make up half of it or more.
BOILERPLATE = (r"(?:(copyright|\(c\)|©)[^.]{0,60}\. ?)?\b(?:all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept (all )?cookies"
               r"|enable javascript|sign in|log in|sign up|subscribe to|newsletter|share this|read more|click here|back to top|powered by|skip to content)\b")
BOILERPLATE_CHARS = 120
#: A line of up to three words without any sentence punctuation is dropped as a menu entry or caption.
BARE = r"^\s*\S+(\s+\S+){0,2}\s*$"
#: Separators or symbol characters per word that mark navigation, tables and debris.  A single one never does.
SYMBOLS_PER_WORD = 0.3
#: Capitals in three words.  Possessive parts never backtrack, so lines of any length take linear time.
THREE_CAPITALS = r"^[^\p{Lu}]*+\p{Lu}\S*+\s[^\p{Lu}]*+\p{Lu}\S*+\s[^\p{Lu}]*+\p{Lu}"
TWO_SYMBOLS = f"[{SYMBOLS}][^{SYMBOLS}]*[{SYMBOLS}]"
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
#: Largest share of a document's characters that dropped lines may hold.
MAX_LOST = 0.5


def _without(text: Column, characters: str) -> Column:
    """Length of ``text`` without these characters."""
    return F.length(F.translate(text, characters, ""))


def bad_line(line: Column) -> Column:
    """Whether a line with words fails a punctuation, navigation or boilerplate rule."""
    size = F.length(line)
    debris = line.rlike(TWO_SYMBOLS) & (size - _without(line, SYMBOLS) > SYMBOLS_PER_WORD * (size - _without(line, " \t") + 1))
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(THREE_CAPITALS)
    bare = ~line.rlike(r"[.!?:;,]") & line.rlike(BARE)
    small = F.lower(line)
    furniture = ((size <= BOILERPLATE_CHARS) & small.rlike(BOILERPLATE)
                 & (2 * F.length(F.regexp_replace(small, BOILERPLATE, "")) <= size))
    return shouted | bare | furniture | debris


def _repeated_words(words: str, span: str) -> list[tuple[str, Column]]:
    """Steps that count the words inside 3-word windows found twice or more.

    Windows are hashed, and the low bits of each hash replaced by the window's
    position, so one sort of plain numbers brings equal windows together.  A
    hash keeps 64 bits less those of the text's word count: 48 or more up to 65,000 words.
    """
    w, mask = F.col(words), F.col(span) - 1
    window = lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    keys = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                       lambda x, i: F.coalesce(window(x, i).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")), F.lit(0).cast("long")))
    s = F.col("_keys")
    same = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(mask)) == 0, F.lit(False))
    repeated = F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | ((i > 0) & same(x, F.get(s, F.greatest(i - 1, F.lit(0))))))
    places = F.flatten(F.transform(repeated, lambda x: F.array(*[x.bitwiseAND(mask) + k for k in range(3)])))
    return [("_keys", F.sort_array(keys)), ("n_repeat_words", F.size(F.array_distinct(places)).cast("long"))]


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with its cleaned text, the counts the decision rests on, and ``kept``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, clean_text and kept.  A text fails at once with under 50 words
    or when over half of its words lie in repeated 3-word windows.  Otherwise
    bad lines go, and the document is kept if they held at most ``max_lost`` of
    its characters.  A null text has no words and fails; its clean_text is null.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: line.rlike(r"[^ \x09-\x0D]")
    # Always true, but Spark does not move a filter below it.  A filter on any of
    # these columns would else repeat the nested steps inside each other.
    stays = F.monotonically_increasing_id() >= 0
    steps = [
        ("_words", F.filter(F.split(t, SPACE + "+"), lambda w: w != "")),
        ("n_words", F.size("_words").cast("long")),
        ("_span", F.expr("shiftleft(1L, cast(ceil(log2(n_words + 1)) as int))")),
        *_repeated_words("_words", "_span"),
        ("_lines", F.split(t, "\n")),
        ("_full", F.filter("_lines", has_word)),
        ("n_dup_lines", (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long")),
        ("word_chars", _without(t, " \t\n\x0b\f\r").cast("long")),
        ("n_symbols", (F.length(t) - _without(t, SYMBOLS)).cast("long")),
        ("clean_text", F.when(F.col(text).isNotNull(), F.array_join(F.filter("_lines", lambda x: ~(has_word(x) & bad_line(x))), "\n"))),
        ("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))),
        ("kept", stays & ~F.col("base_failed") & (F.length(t) - F.length(F.coalesce("clean_text", F.lit(""))) <= max_lost * F.length(t))),
    ]
    for name, column in steps:
        docs = docs.withColumn(name, column)
    return docs.drop("_words", "_span", "_keys", "_lines", "_full")


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their bad lines gone and ``n_chars`` brought up to date.

    Null and empty texts fail.  Repeated rows are judged each, and all other columns come back as they were, whatever their names.
    """
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(docs.schema["n_chars"].dataType)}
    return clean_lines(whole).filter("kept").select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
