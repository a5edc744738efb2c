"""Quality rules whose limits follow the data of each language and source.

Text signals are computed with DataFrame functions, summarized per language
and source in quantile sketches, and each document is compared with the
usual range of its own group.  Sketches merge, so a group with few documents
is judged by its language's sketch, and a small language by that of all
documents, without reading anything again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.stored import stored

#: White space between words: space and the control characters 9 to 13.
SPACE = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Signal -> how far above the usual range a document may always lie.
SIGNALS = {"symbol_share": 0.03, "duplicate_line_share": 0.3, "repeated_word_share": 0.3, "word_length": 3.0}
#: Documents that a group needs for limits of its own.
GROUP_SIZE = 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use) -> Column:
    """``use(value)``, with value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""

    def covered(windows: Column) -> Column:
        # Window hashes with the position in their low bits: sorted, equal windows are neighbours.
        low = F.expr("1L").cast("long")
        mask = F.call_function("shiftleft", low, F.length(F.bin(F.size(windows)))) - 1
        keyed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

        def repeated(keys: Column) -> Column:
            at = lambda j: F.get(windows, F.get(keys, j).bitwiseAND(mask).cast("int"))
            return F.sort_array(
                F.transform(
                    F.filter(keys, lambda x, j: F.coalesce(at(j) == at(j - 1), F.lit(False)) | F.coalesce(at(j) == at(j + 1), F.lit(False))),
                    lambda x: x.bitwiseAND(mask),
                )
            )

        positions = _let(keyed, repeated)
        # A window covers three words, or those up to the next repeated window.
        span = lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b
        )
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(positions, span)).otherwise(F.lit(0).cast("long"))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) >= 3, _let(windows, covered)).otherwise(F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text; null and blank texts count 0."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    def repeats(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    text = F.coalesce(text, F.lit(""))
    words = _let(F.filter(F.split(text, SPACE), lambda w: w != ""), of_words)
    lines = _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")), repeats)
    return F.struct(words.alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("n_dup_lines"))


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of each document's text; columns with their names are replaced."""
    docs = docs.drop(*COUNTS).withColumn("\0counts", text_counts(F.col("text")))
    return docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != "\0counts"),
        *(F.col(f"`\0counts`.words.{c}").alias(c) for c in ("n_words", "word_chars")),
        *(F.col(f"`\0counts`.{c}").alias(c) for c in ("n_symbols", "n_dup_lines")),
        F.col("`\0counts`.words.n_repeat_words").alias("n_repeat_words"),
    )


def _signals() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.nullif(F.col(whole), F.lit(0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_words") * 10,
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def group_limits(counted: DataFrame) -> DataFrame:
    """The highest accepted value of each signal per ``lang`` and ``source``.

    The limit is the median, plus the slack of the signal, plus four times the
    distance from the lower decile to the median.  Unlike upper quantiles, these two
    stay the same when up to half of a group is junk.
    """
    signals = _signals()
    own = counted.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(s) for s, c in signals.items())
    )
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(s).alias(s) for s in signals)]
    by_lang = own.groupBy("lang").agg(*merge)
    total = own.agg(*merge)

    def limits(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
        quantile = lambda s, q: F.kll_sketch_get_quantile_double(s, F.lit(q))
        limit = lambda s, slack: quantile(s, 0.5) + slack + 4 * (quantile(s, 0.5) - quantile(s, 0.1))
        found = F.struct("n", *(limit(s, slack).alias(s) for s, slack in SIGNALS.items()))
        return sketches.where("n > 0").select(*keys, found.alias(name))

    lang = limits(by_lang, ["lang"], "by_lang").withColumnRenamed("lang", "lang_")
    found = limits(own, ["lang", "source"], "own").join(lang, F.col("lang").eqNullSafe(F.col("lang_")), "left")
    found = found.join(limits(total, [], "total"), F.lit(True))  # one row
    chosen = F.when(F.col("own.n") >= GROUP_SIZE, F.col("own")).when(F.col("by_lang.n") >= GROUP_SIZE, F.col("by_lang"))
    return found.select(F.col("lang").alias("\0lang"), F.col("source").alias("\0source"), chosen.otherwise(F.col("total")).alias("\0limits"))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their counts.

    A document fails the base rules with fewer than 50 words, or with over half
    of its words in repeated windows.  Others are kept unless a signal lies
    above the limit of their ``lang`` and ``source`` (null is a value of its own).
    ``counted`` is read twice: pass a stored table.
    """
    counted = counted.drop("base_failed", "kept")
    limits = group_limits(counted)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    same = F.col("lang").eqNullSafe(F.col("\0lang")) & F.col("source").eqNullSafe(F.col("\0source"))
    within = F.lit(True)
    for name, signal in _signals().items():
        within &= F.coalesce(signal <= F.col(f"`\0limits`.{name}"), F.lit(True))
    judged = counted.join(limits, same, "left").withColumns({"base_failed": failed, "kept": ~failed & within})
    return judged.drop("\0lang", "\0source", "\0limits")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Count, store and judge documents: their columns, the counts,
    ``base_failed`` and ``kept``.  An empty table gives no rows."""
    return judge(stored(with_counts(docs), "quality_rules"))
