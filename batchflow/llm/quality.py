"""Quality rules: a table of thresholds compiled into one projection over whole texts.

Words are runs of characters other than ASCII white space. All measures are built-in expressions, so a scan
with these rules stays inside the JVM and needs no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.llm.words import SPACES, words

SYMBOLS = "#*$%&|<>"
#: Frequent function words: English, German, French and Spanish, then Italian, Portuguese, Dutch, Scandinavian languages,
#: Polish, Czech, Russian, Ukrainian, Turkish, Finnish, Hungarian, Romanian, Greek, Arabic, Hindi, Vietnamese, Indonesian.
STOP_WORDS = [
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "was", "for", "on", "are", "as", "it",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "den", "von", "zu", "mit", "sich", "auf", "im",
    "le", "la", "les", "et", "un", "une", "des", "est", "que", "qui", "dans", "pas", "pour", "sur", "du", "de",
    "el", "los", "las", "y", "en", "por", "con", "para", "no", "se", "su", "al", "del", "lo", "como",
    "il", "di", "che", "non", "una", "sono", "della",
    "os", "não", "uma", "com", "em", "do", "da",
    "het", "een", "van", "dat", "niet", "voor", "op",
    "och", "att", "som", "det", "og", "ikke", "til", "på", "med",
    "nie", "się", "na", "jest", "że", "oraz", "przez",
    "je", "který", "také", "ale",
    "и", "в", "не", "на", "что", "как", "это", "по",
    "і", "та", "що", "до",
    "ve", "bir", "bu", "için", "ile", "çok", "olarak",
    "ja", "ei", "että", "oli",
    "az", "és", "hogy", "nem", "egy",
    "și", "nu", "cu", "este", "care",
    "και", "το", "να", "του", "της",
    "في", "من", "على", "أن", "إلى",
    "के", "में", "है", "और", "की",
    "và", "của", "là", "có", "không",
    "yang", "dan", "ini", "dengan", "untuk",
]
#: Every rule: its name, the measure (an SQL expression) and the lowest and highest value a kept text has.
THRESHOLDS = [
    ("mean_word_chars", "word_chars / n_words", 2.0, 15.0),
    ("symbols_per_word", "n_symbols / n_words", None, 0.1),
    ("stop_word_share", "n_stop_words / n_words", 0.02, None),
    ("duplicate_line_share", "n_dup_lines / n_lines", None, 0.5),
    ("ellipsis_line_share", "n_ellipsis_lines / n_lines", None, 0.3),
    ("bullet_line_share", "n_bullet_lines / n_lines", None, 0.9),
]
#: The fewest words of a kept text, and the highest percentage of words inside repeated three-word windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50


def repeated_words(in_order: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    windows = F.slice(F.transform(in_order, lambda w, i: F.xxhash64(w, F.get(in_order, i + 1), F.get(in_order, i + 2))),
                      F.lit(1), F.greatest(F.size(in_order) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        # Equal windows stand side by side once sorted; each repeated window covers the words up to the next one.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = F.transform(_one(ordered, lambda o: F.filter(o, lambda x, i: (
            F.coalesce(x["hash"] == F.get(o, i - 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get(o, i + 1)["hash"], F.lit(False))))), lambda x: x["at"])
        spans = _one(F.sort_array(starts), lambda s: F.transform(
            s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))))
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    return _one(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _one(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def measured(docs: DataFrame) -> DataFrame:
    """The measures of every text beside the document's columns; a null text counts as empty.

    Columns named like a measure are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.translate(line, SPACES, "") != ""  # a line of white space is no line
    count = lambda column, test: F.size(F.filter(column, test))
    measures = {
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_words": F.size("_words"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_stop_words": count("_words", lambda w: F.lower(w).isin(STOP_WORDS)),
        "n_ellipsis_lines": count("_lines", lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")),
        "n_bullet_lines": count("_lines", lambda line: F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")),
    }
    # Were the measures plain columns, Spark would put their expressions in place of their names in a later filter
    # and find the words of a text anew for each of them. It doesn't look into what `inline` makes.
    row = F.inline(F.array(F.struct(*(value.cast("long").alias(name) for name, value in measures.items()))))
    return (docs.drop(*measures)
            .withColumns({"_words": words(text), "_lines": F.filter(F.split(text, "\n"), has_word)})
            .select(*(F.col(f"`{name}`") for name in docs.columns if name not in measures), row))


def within(thresholds=THRESHOLDS) -> Column:
    """True if a measured text meets every threshold; a measure without a value (no words) fails."""
    rules = [F.lit(True)]
    for _, measure, low, high in thresholds:
        value = F.try_divide(*map(F.expr, measure.split(" / ")))
        rules += [value >= low] if low is not None else []
        rules += [value <= high] if high is not None else []
    return F.coalesce(reduce(Column.__and__, rules), F.lit(False))


def judged(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Measures of every text with `base_failed` (too short or too repetitive) and the verdict `kept`."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return measured(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & within(thresholds))
