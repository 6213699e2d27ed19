"""Quality rules whose cutoffs come from labelled documents, with a bound on wrong rejections.

Each rule rejects documents from some level of a measure upwards. Its cutoff is found on
documents labelled good, separately for short, medium and long ones. From the mildest cutoff
down, an exact binomial test asks whether the share of good documents rejected is below the
rule's allowance; the first cutoff that fails ends the search, so testing many costs nothing.
Allowance and error probability are divided among rules and strata. All rules of a stratum
together then reject at most ``max_loss`` of its good documents, with probability
``1 - error`` for all strata at once. Where labels are too few to prove this, a rule stays off.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.sources.workspace import new_run_folder

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Strata by number of words: below the first, below the second, and all others.
STRATA = (200, 1_000)
#: Levels of a measure: whole percent, or quarter characters of mean word length; the last is open.
TOP_LEVEL = 100
MAX_LOSS = 0.02
ERROR = 0.05

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, though lambdas inside refer to it often."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""

    def covered(places: Column) -> Column:
        # a window covers three words, less those that the next one covers too
        overlaps = F.aggregate(F.sequence(F.lit(1), F.size(places) - 1), F.lit(0), lambda total, i: total + F.greatest(F.lit(0), 3 - F.get(places, i) + F.get(places, i - 1)))
        return 3 * F.size(places) - F.when(F.size(places) > 1, overlaps).otherwise(0)

    def repeated(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            window = lambda i: F.get(ordered, i)["window"]
            twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: F.coalesce(window(i) == window(i - 1), F.lit(False)) | F.coalesce(window(i) == window(i + 1), F.lit(False)))
            return F.sort_array(F.transform(twice, lambda i: F.get(ordered, i)["place"]))

        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(_let(ordered, places), covered)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) > 3, _let(windows, repeated)).otherwise(0)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts in ``MEASURES`` for each row; a null text has no words.

    Words are runs of characters other than ASCII white space; ``word_chars`` counts their
    characters, ``n_symbols`` those in ``SYMBOLS``, ``n_capitals`` the ASCII capitals,
    ``n_lines`` the lines with a word and ``n_dup_lines`` those equal to an earlier one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES[1:], " " * 5), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    length = F.length(text)
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    read = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = read.select(
        "id",
        of_words.alias("words"),
        of_lines.alias("lines"),
        F.length(_without(text, SPACES)).alias("word_chars"),
        (length - F.length(_without(text, SYMBOLS))).alias("n_symbols"),
        (length - F.length(_without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).alias("n_capitals"),
    )
    columns = {"n_words": "words.n", "n_repeat_words": "words.repeated", "n_lines": "lines.n", "n_dup_lines": "lines.repeated"}
    return found.select(F.col("id").alias(id_col), *[F.col(columns.get(m, m)).cast("long").alias(m) for m in MEASURES])


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    return sum(((F.col("n_words") >= limit).cast("int") for limit in STRATA), F.lit(0))


def levels() -> dict[str, Column]:
    """Each rule's level; higher is worse."""

    def share(part: str, whole: str, scale: int = 100) -> Column:
        return F.least(F.floor(scale * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(TOP_LEVEL)).cast("int")

    return {
        "symbols": share("n_symbols", "n_words"),
        "repeated lines": share("n_dup_lines", "n_lines"),
        "repeated words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "long words": share("word_chars", "n_words", 4),
    }


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial over n trials, for k below the mean; 1.0 from there on.

    The terms are summed from the largest down and soon vanish, so huge counts are cheap.
    """
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-17 and term > 0:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def cutoffs(counts: Iterable[tuple[int, str, int, int]], rules: Iterable[str], max_loss: float = MAX_LOSS, error: float = ERROR) -> dict[tuple[int, str], int]:
    """The lowest proven cutoff of each (stratum, rule); those without one are absent.

    ``counts`` holds (stratum, rule, level, good documents).
    """
    found, rules = {}, list(rules)
    by_level: dict[tuple[int, str], dict[int, int]] = {}
    for layer, rule, level, good in counts:
        by_level.setdefault((layer, rule), {})[level] = good
    allowed, risk = max_loss / len(rules), error / (len(rules) * (len(STRATA) + 1))
    for key, good in by_level.items():
        total, rejected = sum(good.values()), 0
        for level in range(TOP_LEVEL, 0, -1):
            rejected += good.get(level, 0)
            if binomial_cdf(rejected, total, allowed) > risk:
                break
            found[key] = level
    return found


def calibrate(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_loss: float = MAX_LOSS, error: float = ERROR) -> dict[tuple[int, str], int]:
    """Cutoffs from the documents that ``labels`` (id, quality) calls good and the base rules keep.

    The driver gets one count per stratum, rule and level, however many documents there are.
    """
    good = labels.where("quality = 1").select(F.col(f"`{id_col}`").alias("id")).distinct()
    rows = measured.withColumnRenamed(id_col, "id").join(good, "id", "left_semi").where(~base_failed())
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), level.alias("level")) for name, level in levels().items()])).alias("rule")
    counts = rows.select(stratum().alias("stratum"), each).groupBy("stratum", "rule.rule", "rule.level").count().collect()
    return cutoffs(map(tuple, counts), levels(), max_loss, error)


def rejected(limits: dict[tuple[int, str], int]) -> Column:
    """Whether some rule's level reaches its cutoff in the document's stratum."""
    level, found = levels(), F.lit(False)
    for (layer, rule), limit in limits.items():
        found = found | ((stratum() == layer) & (level[rule] >= limit))
    return found


def judge(measured: DataFrame, limits: dict[tuple[int, str], int]) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected(limits))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; its texts are read once."""
    kept = new_run_folder(spark, "quality")
    measure(spark.read.parquet(f"{folder}/documents.parquet")).write.parquet(kept)
    measured = spark.read.parquet(kept)
    limits = calibrate(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(measured, limits)
