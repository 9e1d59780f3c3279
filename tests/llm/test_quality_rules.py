import pytest

from chargehouse.llm.quality_rules import (
    fit_prior,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


def test_text_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a a a", "a a a a", "a b c x a b c", "ab c d a bc d", "# * $%& |<> @"),
        "same\nsame\nsame \n\n \n\n \nsame\r\nsame",
        generate_text(1, 300, vocabulary=8),
        generate_text(2, 100_000, vocabulary=200),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = brute_force.words(text)
        lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
        symbol_count = sum(character in "#*$%&|<>" for character in text or "")
        counts = (len(words), len("".join(words)), symbol_count, len(lines))
        repeat_counts = (
            len(lines) - len(set(lines)),
            sum(brute_force.mark_repeated_windows([words], 3)[0]),
        )
        expected.append((doc_id, None, *counts, *repeat_counts))
    assert_rows_equal(
        compute_text_metrics(
            make_documents_df(spark, texts, source=[None] * len(texts))
        ),
        expected,
    )


def test_extracts_host_from_url_or_bare_hostname(spark):
    sources = ["https://WWW.Example.org:8080/a?b", "example.org", " src0 ", "", None]
    rows = collect_sorted_by_id(
        compute_text_metrics(make_documents_df(spark, ["x"] * 5, source=sources))
    )
    assert [row.host for row in rows] == [
        "example.org",
        "example.org",
        "src0",
        None,
        None,
    ]


def test_host_filter_rejects_spam_host_but_keeps_host_with_few_documents(spark):
    host_counts = {f"fair{n}": (2 + n % 3, 28) for n in range(30)} | {
        "spam": (45, 5),
        "small": (2, 1),
    }
    rows = [
        (host, "short" if i < n_failing else generate_text(i, 60))
        for host, (n_failing, n_passing) in host_counts.items()
        for i in range(n_failing + n_passing)
    ]
    sources, texts = zip(*rows, (None, generate_text(1, 60)))
    result_df = apply_quality_rules(
        make_documents_df(spark, texts, source=sources, kept=texts, host=texts)
    )
    passing_by_host = {row.host: row for row in result_df.collect() if not row.failed}
    assert {host for host, row in passing_by_host.items() if not row.kept} == {"spam"}
    assert (
        0.1
        < passing_by_host["small"].host_rate
        < 0.5
        < passing_by_host["spam"].host_rate
        < 0.9
    )
    assert passing_by_host[None].host_rate is None


def test_rule_thresholds_with_null_ids_and_duplicate_rows(spark):
    repeated_passage = generate_text(1, 13, vocabulary=10**6)
    texts = [
        generate_text(2, 49, vocabulary=10**6),
        *[generate_text(2, 50, vocabulary=10**6)] * 2,
        f"{repeated_passage} {generate_text(3, 26, vocabulary=10**6)} {repeated_passage}",
        f"{repeated_passage} {generate_text(3, 25, vocabulary=10**6)} {repeated_passage}",
        generate_text(4, 60).replace(" ", "### "),
    ]
    docs_df = make_documents_df(
        spark, texts, ids=[0, 1, 1, 2, 3, None], source=[None] * 6
    )
    actual = [
        (row.base_failed, row.kept)
        for row in collect_sorted_by_id(apply_quality_rules(docs_df))
    ]
    assert actual == [
        (True, False),
        *[(False, True)] * 3,
        (True, False),
        (False, False),
    ]


@pytest.mark.parametrize(
    "hosts, mean, strength",
    [
        ([], 0, 1000),
        ([(3, 10)], 0.3, 1000),
        ([(0, 1), (1, 1)], 0.5, 1000),
        ([(0, 100), (100, 100)], 0.5, 2),
        ([(10, 100), (30, 100)], 0.2, 0.99 / 0.0525 - 1),
    ],
)
def test_prior_strength_decreases_with_between_host_variance(
    spark, hosts, mean, strength
):
    prior = fit_prior(spark.createDataFrame(hosts, "failures bigint, documents bigint"))
    assert (prior.mean, prior.strength) == pytest.approx((mean, strength))


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, tiny_data):
    metrics_df = compute_text_metrics(
        spark.read.parquet(f"{tiny_data}/documents.parquet")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
