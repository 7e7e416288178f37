import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from searoom.llm.host_quality import (
    extract_domain,
    drop_low_quality_documents,
    estimate_prior,
    evaluate_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    numbered,
    create_edge_case_df,
    generate_text,
    count_row_values,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def site(source: str, n_passing: int, n_failing: int) -> list[dict]:
    return [
        make_document(n, generate_text(n) if n < n_passing else "too short", source)
        for n in range(n_passing + n_failing)
    ]


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "c#",
        "<é>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
    ]
    rows = numbered(
        "".join(rng.choices(fragments, k=length)) for length in range(0, 600, 2)
    )
    evaluated_df = evaluate_documents(create_documents_df(spark, rows))
    assert count_row_values(evaluated_df, *COUNT_COLUMNS, "base_failed") == Counter(
        map(brute_force, rows)
    )


def test_reports_each_failed_rule(spark):
    texts_by_rule = {
        "": generate_text(0, 50),
        "short": generate_text(0, 49),
        "repetitive": " ".join([generate_text(0, 30).replace("\n", " ")] * 2),
        "symbols": generate_text(0).replace(" ", " | "),
        "duplicate_lines": generate_text(0)
        + "".join(f"\nmenu\nmenu\nmenu\nitem{n}" for n in range(11)),
        "word_length": generate_text(0, 900).replace(" ", ""),
    }
    results = (
        evaluate_documents(create_documents_df(spark, numbered(texts_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (rule, not rule) for rule in texts_by_rule
    ]


def test_blocks_only_hosts_with_sufficient_evidence(spark):
    rows = [row for n in range(30) for row in site(f"fair{n}", 20 - n % 5, n % 5)]
    rows += (
        site("https://www.Spam.example/x", 10, 90)
        + site("new", 1, 2)
        + site(None, 1, 50)
    )
    passing_rows = (
        evaluate_documents(create_documents_df(spark, rows))
        .filter("failed_rules = ''")
        .collect()
    )
    results_by_host = {row.host: row for row in passing_rows}
    assert {host for host, row in results_by_host.items() if not row.kept} == {
        "spam.example"
    }
    assert (
        0.2
        < results_by_host["new"].host_rate
        < 0.5
        < results_by_host["spam.example"].host_rate
        < 0.9
    )
    filtered_df = drop_low_quality_documents(create_documents_df(spark, rows))
    assert filtered_df.count() == len(passing_rows) - 10


def test_recovers_prior_from_hosts_of_varying_sizes(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    host_stats = list(
        zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts))).tolist(),
        )
    )
    prior = estimate_prior(
        spark.createDataFrame(host_stats, "host_documents long, host_failures long")
    )
    assert prior.mean == pytest.approx(0.25, abs=0.01)
    assert prior.strength == pytest.approx(12, rel=0.15)


def test_extracts_normalized_domains(spark):
    origins = ["http://user@WWW.a.example:80/b?c", "a.example", "Books", "", None]
    origins_df = spark.createDataFrame(
        [(origin,) for origin in origins], "origin string"
    )
    domains = [
        row[0] for row in origins_df.select(extract_domain(col("origin"))).collect()
    ]
    assert domains == ["a.example", "a.example", "books", "", ""]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_df(spark)
    evaluated_df = evaluate_documents(docs_df)
    assert count_row_values(evaluated_df, *COUNT_COLUMNS, "base_failed") == Counter(
        map(brute_force, EDGE_CASE_ROWS)
    )
    filtered_df = drop_low_quality_documents(docs_df)
    expected = Counter(
        (row["doc_id"], row["text"])
        for row in EDGE_CASE_ROWS
        if not brute_force(row)[-1]
    )
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and count_row_values(filtered_df, "doc_id", "text") == expected
    )


def test_handles_empty_input(spark):
    assert evaluate_documents(create_documents_df(spark, [])).isEmpty()
