"""Rules for the quality of prose, compiled into one Spark projection.

`MEASURES` name what is measured on a text and `THRESHOLDS` say which values prose has. All of it is
Spark expressions, so the rules run in the scan's own stage without Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "au dans de des du en est et la le les pas pour que qui un une "
    "auch das dem den der die ein eine für im ist mit nicht sich und von zu "
    "como con del el es las lo los no por se su una y"
).split()

# Measures as SQL, in steps. A name that begins with _ is for the next step only, so that texts and arrays
# aren't carried further than needed.
MEASURES: tuple[dict[str, str], ...] = (
    {
        "_words": rf"filter(split(_text, r'{SPACE}+'), w -> w != '')",
        "_lines": r"transform(filter(split(_text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]'), x -> xxhash64(x))",
        "n_symbols": rf"cast(char_length(_text) - char_length(regexp_replace(_text, r'{SYMBOLS}', '')) as long)",
        "word_chars": rf"cast(char_length(regexp_replace(_text, r'{SPACE}+', '')) as long)",
        "n_capitals": r"char_length(_text) - char_length(regexp_replace(_text, r'\p{Lu}', ''))",
    },
    {
        "n_words": "cast(size(_words) as long)",
        "n_stop_words": f"size(filter(_words, w -> lower(w) in ({', '.join(repr(w) for w in STOP_WORDS)})))",
        "n_lines": "size(_lines)",
        "n_dup_lines": "cast(size(_lines) - size(array_distinct(_lines)) as long)",
        "_windows": "slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))), 1, greatest(size(_words) - 2, 0))",
    },
    # Only if some windows repeat are they sorted, which makes equal ones neighbours.
    {"_sorted": "if(size(array_distinct(_windows)) = size(_windows), array(), sort_array(transform(_windows, (h, i) -> struct(h, i))))"},
    {
        "_repeated": "sort_array(transform(filter(_sorted, (x, k) -> x.h <=> get(_sorted, k - 1).h or x.h <=> get(_sorted, k + 1).h), x -> x.i))"
    },
    # Each repeated window adds the words that the one before it didn't cover.
    {
        "n_repeat_words": "cast(aggregate(transform(_repeated, (i, k) -> least(3, i - coalesce(get(_repeated, k - 1), -3))), 0, (a, b) -> a + b) as long)"
    },
    {
        "mean_word_length": "try_divide(word_chars, n_words)",
        "symbols_per_word": "try_divide(n_symbols, n_words)",
        "stop_word_share": "try_divide(n_stop_words, n_words)",
        "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
        "capital_share": "try_divide(n_capitals, word_chars)",
        "base_failed": "n_words < 50 or 100 * n_repeat_words > 50 * n_words",
    },
)

# Measure, least and greatest value that prose has.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.04, None),
    ("duplicate_line_share", None, 0.5),
    ("capital_share", None, 0.5),
)


def score_quality(documents: DataFrame, thresholds: tuple[tuple[str, float | None, float | None], ...] = THRESHOLDS) -> DataFrame:
    """Measures of every document's whole text, and whether it is kept.

    `base_failed` marks texts of under 50 words and those where over half the words lie in repeated
    three-word windows; `kept` texts pass that and every threshold. Null and empty texts have no words and
    fail. Repeated rows are measured each; other columns than doc_id and text are not read.
    """
    found = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("_text"))
    for step in MEASURES:
        found = found.select(*[c for c in found.columns if c[0] != "_"], *[F.expr(sql).alias(name) for name, sql in step.items()])
    bounds = [f"{name} >= {least}" for name, least, _ in thresholds if least is not None]
    bounds += [f"{name} <= {most}" for name, _, most in thresholds if most is not None]
    kept = F.expr(" and ".join(["not base_failed", *(f"coalesce({b}, false)" for b in bounds)]))
    measures = [name for name, _, _ in thresholds]
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), *measures
    )
