"""Tests that source mixing meets its per-source targets using Pareto sampling."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.mixing import apply_mix, plan_mix
from tallyhouse.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    assign_doc_ids,
    generate_text,
    words_of,
)


def reference_source_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_is_pareto_sample(plan_df, documents_df):
    uniform = (shiftrightunsigned(xxhash64(lit(0), "doc_id"), 12) + 0.5) / 2**52
    input_df = documents_df.select(
        "doc_id", "text", "source", uniform.alias("u")
    ).dropna(subset="doc_id")
    rows = plan_df.join(input_df.distinct(), "doc_id", "full").collect()
    source_sizes = Counter()
    for row in rows:
        assert row.size == len(words_of(row.text))
        source_sizes[row.source] += row.size

    def odds_ratio(row):
        return row.u / (1 - row.u) * (1 - row.inclusion) / (row.inclusion or 1)

    for source, target in reference_source_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        full_epochs, remaining = divmod(target, source_sizes[source] or 1)
        for row in sorted(source_rows, key=odds_ratio):
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(float(target)),
            )
            assert (
                row.taken
                == (full_epochs + (row.size / 2 < remaining)) * row.size
                <= 3 * row.size
            )
            remaining -= row.size
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.independent
def test_source_mix_is_pareto_sample(spark, medium_dir):
    input_dir = str(medium_dir)
    assert_is_pareto_sample(
        source_mix(spark, input_dir), read_documents(spark, input_dir)
    )


@pytest.mark.independent
def test_handles_edge_case_rows_and_sources_regardless_of_partitioning(spark):
    source_names = ["hot", "hot", "hot", "hot", None, "", "Z", "null", "￿", "😀"]
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *(generate_text(n, n % 90) for n in range(900)),
        ]
    )
    sources = (
        ["wordless"] * 5 + ["tiny"] * 6 + [source_names[n % 10] for n in range(901)]
    )
    documents_df = documents(
        spark, [*rows, rows[-1], (None, "a")], source=[*sources, sources[-1], "Z"]
    )
    plan_df = plan_mix(documents_df)
    assert_is_pareto_sample(plan_df, documents_df)
    assert collect_sorted_rows(
        plan_mix(documents_df.repartition(5, "text"))
    ) == collect_sorted_rows(plan_df)


@pytest.mark.independent
def test_explicit_weights_give_expected_targets_and_inclusion_rates(spark):
    rows = assign_doc_ids(["w " * (1 + 3 * (n % 2)) for n in range(9000)])
    documents_df = documents(
        spark, rows, source=["a"] * 6000 + [None] * 2000 + ["unwanted"] * 1000
    )
    plan_df = plan_mix(
        documents_df, {"a": 1, None: 1}, budget_share=0.8, preference="size"
    )
    plan_pdf = plan_df.toPandas()
    assert dict(zip(plan_pdf.source_size, plan_pdf.target)) == {
        15_000: 9000,
        5000: 9000,
        2500: 0,
    }
    for (source_size, inclusion), copies in plan_pdf.groupby(
        ["source_size", "inclusion"]
    ).copies:
        assert copies.mean() == pytest.approx(
            (source_size == 5000) + inclusion, abs=0.04
        )
    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    )
