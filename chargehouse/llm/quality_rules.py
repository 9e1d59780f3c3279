"""Rule-based quality filtering of documents and of whole hosts, in built-in functions only."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from chargehouse.storage.scratch import materialize

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# The prior counts as at least and at most this many documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """When a document fails, and which share of failing documents condemns a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 80
    max_host_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """What is believed of a host's failure rate before seeing its documents."""

    mean: float
    strength: float

    def shrunk_rate(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One verdict per row of `docs`, which needs `doc_id`, `text` and `source`.

    Returns the columns of `measure` and `host_verdicts`, and:

    - `base_failed`: the text is too short, or too many of its words are in repeated windows.
    - `failed`: that, or it has too many symbols or repeated lines.
    - `kept`: it did not fail, and its host was not rejected.

    Null and empty texts have no words and fail. A document without a source has no host figures
    and is judged alone. Repeated rows each count for their host and get equal verdicts. `doc_id` is
    only passed on, and all other input columns are ignored. No text is shuffled.
    """
    checked = materialize(_with_failure_flags(compute_text_metrics(docs), rules))
    judged = checked.join(evaluate_hosts(checked, rules), "host", "left")
    kept = ~col("failed") & ~col("host_rejected").eqNullSafe(True)
    return judged.select(
        *checked.columns,
        "host_documents",
        "host_rate",
        "host_rejected",
        kept.alias("kept")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """`doc_id`, the `host` that `source` names as a URL or by itself, and these counts:

    - `n_words`, `word_chars`: runs between ASCII white space, and their characters.
    - `n_symbols`: characters out of `#*$%&|<>`.
    - `n_lines`, `n_dup_lines`: lines with a word, and those that equal an earlier line.
    - `n_repeat_words`: words in three-word windows that the text holds more than once.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    parts = docs.select(
        "doc_id",
        _extract_host(col("source").cast("string")).alias("host"),
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        regexp_count(text, lit(_SYMBOL)).alias("symbols"),
    )
    counts = (
        size("words"),
        length(array_join("words", "")),
        col("symbols"),
        size("lines"),
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("words")),
    )
    named = (
        count.cast("bigint").alias(name) for name, count in zip(_METRIC_COLUMNS, counts)
    )
    return parts.select("doc_id", "host", *named)


def evaluate_hosts(
    checked: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per `host` of rows with `failed`: `host_documents`, `host_rate` and `host_rejected`.

    The rate is shrunk towards that of all hosts, so a few bad pages do not condemn a small host.
    """
    hosts = materialize(
        checked.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    rate = fit_prior(hosts).shrunk_rate(col("failures"), col("documents"))
    return hosts.select(
        "host",
        col("documents").alias("host_documents"),
        rate.alias("host_rate"),
        (rate > rules.max_host_rate).alias("host_rejected"),
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """The beta prior that explains the hosts' `failures` among `documents`, by their moments.

    Each host counts once, so that a huge one does not set the standard for all. The variance that
    chance alone gives small hosts is taken out. Without any evidence on how hosts differ, as with a
    single host, the prior is as strong as allowed.
    """
    rate = col("failures") / col("documents")
    mean, variance, chance = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if not variance or chance == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _with_failure_flags(measured: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds(part: str, percent: int, whole: str) -> Column:
        return 100 * col(part) > percent * col(whole)

    too_short = col("n_words") < rules.min_words
    base_failed = too_short | exceeds(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds("n_symbols", rules.max_symbol_percent, "word_chars")
        | exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    return measured.withColumns({"base_failed": base_failed, "failed": failed})


def _extract_host(source: Column) -> Column:
    name = lower(coalesce(try_parse_url(source, lit("HOST")), trim(source)))
    return nullif(regexp_replace(name, r"^www\.", ""), lit(""))


def _count_repeated_words(words: Column) -> Column:
    """Sorting a text's windows puts equal ones side by side, in n log n steps for any length.

    All windows are sorted as numbers: a hash in the high half, the position in the low. Only those
    that share a hash are then sorted as text, which makes the count exact.
    """

    def window(at: Column) -> list[Column]:
        return [get(words, at + step) for step in range(_REPEAT_WINDOW)]

    def numbered(at: Column) -> Column:
        return shiftleft(xxhash64(*window(at)), 32) + at

    def spelled(number: Column) -> Column:
        at = pmod(number, 2**32).cast("int")
        return concat_ws(" ", *window(at), at)

    def places(text: Column) -> Column:
        at = substring_index(text, " ", -1).cast("int")
        return sequence(at, at + _REPEAT_WINDOW - 1)

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    suspects = _filter_duplicates_by_key(
        transform(starts, numbered), lambda number: shiftright(number, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(suspects, spelled),
        lambda text: substring_index(text, " ", _REPEAT_WINDOW),
    )
    covered = size(array_distinct(flatten(transform(repeated, places))))
    return when(size(words) > _REPEAT_WINDOW, covered).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their `key`, which must be their leading part, with another."""

    def twins(ordered: Column) -> Column:
        def has_twin(value: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(value) == before) | (key(value) == after)

        return F.filter(ordered, has_twin)

    # Passing the sorted values through a lambda has them sorted only once.
    return transform(array(sort_array(values)), twins)[0]
