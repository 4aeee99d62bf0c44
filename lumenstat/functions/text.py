"""Text cleaning: lower-case, white-space tokens, English stop-word removal.

Tokens follow Spark ML's ``Tokenizer``: the text is lower-cased (full Unicode)
and split at every ASCII white-space character (space, tab, newline, carriage
return, vertical tab, form feed); leading and inner empty tokens stay, trailing
ones go, punctuation stays attached and a non-breaking space is not a separator.
The empty text gives ``['']``; null text gives ``[]`` (the tokenizer itself would
fail on null, so null is fed to it as a single space, which also yields ``[]``).

Stop words are removed with ``StopWordsRemover`` (case-insensitive, order and
repeats kept).  Both stages run in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# in its own order; 181 words.  Kept as text so SQL checks can use the same list.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what which "
    "who whom this that these those am is are was were be been being have has had having do "
    "does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on "
    "off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will "
    "just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't "
    "wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't "
    "shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()

# ASCII white space as a regex class: space, tab, newline, vertical tab, form feed, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(df: DataFrame, text_col: str = "comment_text", words_col: str = "words") -> DataFrame:
    """Add ``words``: lower-cased white-space tokens of ``text_col`` (null text -> [])."""
    tmp = f"__{words_col}_text"
    staged = df.withColumn(tmp, F.coalesce(F.col(text_col), F.lit(" ")))
    return Tokenizer(inputCol=tmp, outputCol=words_col).transform(staged).drop(tmp)


def remove_stop_words(df: DataFrame, words_col: str = "words", filtered_col: str = "filtered",
                      stop_words: list[str] | None = None) -> DataFrame:
    """Add ``filtered``: the tokens minus stop words, order and repeats kept."""
    remover = StopWordsRemover(inputCol=words_col, outputCol=filtered_col,
                               stopWords=list(stop_words or ENGLISH_STOP_WORDS),
                               caseSensitive=False)
    return remover.transform(df)


def clean_text(df: DataFrame, text_col: str = "comment_text", words_col: str = "words",
               filtered_col: str = "filtered", stop_words: list[str] | None = None) -> DataFrame:
    """The cleaning step: tokens and stop-word-free tokens, added as two columns."""
    return remove_stop_words(tokenize(df, text_col, words_col), words_col, filtered_col, stop_words)


def tokens_sql(text: str) -> str:
    """The token rule as a DuckDB expression over the text column ``text``."""
    ws = "[ \\t\\n\\v\\f\\r]"
    return (f"CASE WHEN {text} IS NULL THEN []::VARCHAR[] "
            f"WHEN {text} = '' THEN [''] "
            f"WHEN regexp_full_match({text}, '{ws}+') THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(regexp_replace(lower({text}), '{ws}+$', ''), '{ws}') END")


def stop_words_sql() -> str:
    """The stop-word list as a DuckDB list literal."""
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"[{quoted}]"
