"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    reference_components,
    generate_words,
    generate_text,
    make_documents_df,
)
from tests.support import get_data_dir, collect_sorted_rows
from tollbook.llm import corpus
from tollbook.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from tollbook.llm.linking import cluster_nodes
from tollbook.llm.queries import shingle_groups


def reference_jaccard_groups(
    texts: dict[int, str | None], size: int, threshold: Fraction
) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in reference_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(("size", "threshold"), [(4, "0.85"), (1, "0.5")])
def test_groups_match_brute_force(spark, size, threshold):
    rng = random.Random(0)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    boundary_words = generate_words(3, 103)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ttwo",
        "one  two",
        "one two two",
        "É a",
        "é a",
        "x " * 50,
        "x " * 60,
        generate_text(4, 60_000),
        generate_text(4, 59_000),
        " ".join(boundary_words),
        " ".join(boundary_words[:88]),
        " ".join(boundary_words[16:]),
        *[
            " ".join(apply_random_edits(base_words, 1 + seed % 5, seed))
            for seed in range(120)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)],
        *[" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)],
        *[" ".join(rng.sample(generate_words(5, 25), 6)) for _ in range(60)],
    ]
    groups_df = find_jaccard_groups(make_corpus(spark, texts), size, float(threshold))
    assert sorted(map(tuple, groups_df.collect())) == reference_jaccard_groups(
        dict(enumerate(texts)), size, Fraction(threshold)
    )


def test_clusters_skewed_bucket_without_comparing_all_pairs(spark):
    pair_counts = []

    def verify(pairs_df: DataFrame) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("a < 2999 AND b < 2999 OR a + b = 2999 + 1234")

    postings_df = spark.range(3000).selectExpr(
        "0 AS bucket", "id AS node", "id AS rank"
    )
    groups_df = cluster_nodes(postings_df, lambda left, right: F.lit(True), verify)
    assert (
        collect_sorted_rows(groups_df.groupBy("component").count(), "count")
        == [(3000,)]
        and sum(pair_counts) < 4 * 3000
    )


def test_keeps_one_document_per_group_including_its_duplicate_rows(spark):
    docs = make_documents_df(
        spark,
        [{"doc_id": i, "text": generate_text(0, 200 + i)} for i in (-3, -3, 5, 5, 8)]
        + [{"doc_id": 9}],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(-3,), (-3,), (9,)]
    assert find_jaccard_groups(make_corpus(spark, [])).isEmpty()


def test_shared_corpus_groups_match_brute_force(spark):
    texts = dict(
        corpus.documents(spark, get_data_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    groups_df = shingle_groups(spark, get_data_dir("sf0.001"))
    assert sorted(map(tuple, groups_df.collect())) == reference_jaccard_groups(
        texts, 4, Fraction("0.85")
    )
