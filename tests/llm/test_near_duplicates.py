from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import near_duplicates, setsketch
from milepost.llm.definitions import NEAR_DUPLICATE_REPORT
from milepost.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from milepost.llm.queries import near_duplicate_report
from milepost.llm.shingles import SimilarityConfig, build_shingle_sets
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import make_documents, generate_text

TRIGRAMS = SimilarityConfig(words=3, threshold=0.85)


def reference_shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    sets = {doc_id: reference_shingles(text, config.words) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and len(sets[left] & sets[right]) >= config.ratio * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(sets[doc_id]), component[doc_id], doc_id == component[doc_id])
        for doc_id in sets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_sketch(elements: np.ndarray) -> np.ndarray:
    return setsketch.build_sketches(np.zeros(len(elements), np.int64), elements, 1)[0]


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_merged_sketches_equal_sketch_of_union(size):
    left, right = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype=np.uint64
    )
    assert (
        setsketch.merge(build_sketch(left), build_sketch(right))
        == build_sketch(np.concatenate([left, right]))
    ).all()


@pytest.mark.parametrize(
    "own, other, shared", [(15, 15, 170), (0, 100, 100), (400, 100, 125), (1, 1, 2)]
)
def test_joint_jaccard_estimate_is_accurate_and_maximizes_likelihood(
    own, other, shared
):
    jaccard = shared / (own + other + shared)
    estimates = []
    for seed in range(60):
        elements = np.random.default_rng(seed).integers(
            2**64, size=own + shared + other, dtype=np.uint64
        )
        left = elements[: own + shared]
        right = elements[own:]
        pair = setsketch.SketchComparison(
            build_sketch(left),
            len(left),
            build_sketch(right)[None],
            np.array([len(right)]),
        )
        estimates.append(pair.similarity()[0])
        candidates = np.linspace(
            0.01, min(len(left), len(right)) / max(len(left), len(right)), 50
        )
        assert (
            pair.log_likelihood(pair.similarity())
            >= max(map(pair.log_likelihood, candidates)) - 0.01
        )
        assert pair.may_reach(jaccard) and not (jaccard < 0.6 and pair.may_reach(0.85))
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.015)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_and_overlaps_match_reference(width):
    texts = [
        "",
        " \t\n",
        "A",
        "a b",
        "a\x0bb\x0cc\rd e f",
        "A B C D E F",
        "É é É é É é",
        "a\u00a0b c\x1cd",
        "a a a a a a",
    ]
    hashed = build_shingle_sets(pa.array(texts), width)
    expected = [reference_shingles(text, width) for text in texts]
    for i, j in np.ndindex(len(texts), len(texts)):
        assert len(np.intersect1d(hashed[i], hashed[j])) == len(
            expected[i] & expected[j]
        )


def test_report_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_same_rows(
        near_duplicate_report(spark, str(folder)).toArrow(),
        connect_duckdb(folder),
        NEAR_DUPLICATE_REPORT,
    )


@pytest.mark.parametrize(
    "block_weight", [10**6, 4000], ids=["one block", "many blocks"]
)
def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, block_weight
):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    long = generate_text(rng, 60_000)
    words = [f"w{n}" for n in range(22)]
    variants = [apply_random_edits(rng, base, rng.randint(1, 9)) for _ in range(120)]
    edited_variants = [apply_random_edits(rng, text, 1) for text in variants[:40]]
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    threshold_cases = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE",
        "one two",
        "É",
        "é",
        long,
        apply_random_edits(rng, long, 500),
        *[chain[0]] * 50,
    ]
    texts = [*variants, *edited_variants, *chain, *threshold_cases, *edge_cases]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), TRIGRAMS, block_weight
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, TRIGRAMS
    )


@pytest.mark.parametrize("bridged", [False, True], ids=["apart", "bridged"])
def test_neighbouring_dense_clusters_avoid_all_pairs_comparison(
    spark, monkeypatch, bridged
):
    rng = random.Random(3)
    verified_counts = []
    original_verify = near_duplicates._verified_links

    def spy_on_verify(members_df, *args):
        verified_counts.append(members_df.count())
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_on_verify)
    common_prefix = generate_text(rng, 170)
    templates = [f"{common_prefix} {generate_text(rng, 25)}" for _ in range(2)]
    rows = [
        (doc_id, apply_random_edits(rng, templates[doc_id % 2], 1))
        for doc_id in range(400)
    ]
    if bridged:
        # Each truncated template matches both its own cluster and the other truncated template.
        rows += [
            (400 + n, " ".join(template.split()[:182]))
            for n, template in enumerate(templates)
        ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), TRIGRAMS, block_weight=6000
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, TRIGRAMS
    )
    assert clusters_df.filter("kept").count() == (1 if bridged else 2)
    # Each text is verified once within its own block and once more against the few outliers.
    assert sum(verified_counts) < 2.5 * len(rows)


def test_duplicate_doc_id_with_same_length_text_preserves_matches(spark):
    rng = random.Random(4)
    base = " ".join(f"w{n}" for n in range(200))
    outliers = [apply_random_edits(rng, base, 8) for _ in range(6)]
    texts = [
        *outliers,
        *(apply_random_edits(rng, text, 1) for text in [*outliers, *[base] * 60]),
    ]
    unrelated = [
        (doc_id, " ".join(f"other{doc_id}x{n}" for n in range(200)))
        for doc_id in range(12)
    ]
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        make_documents(spark, [*rows, *unrelated]), TRIGRAMS, block_weight=6000
    )
    assert sorted(set(map(tuple, clusters_df.collect()))) == brute_force_clusters(
        rows, TRIGRAMS
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other = generate_text(rng, 200)
    rows = [
        (3, text),
        (3, text),
        (5, apply_random_edits(rng, text, 2)),
        (7, "b"),
        (7, "a"),
        (8, other),
        (9, None),
        (None, text),
    ]
    input_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == [
        (3, text),
        (7, "a"),
        (8, other),
        (9, None),
        (None, text),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_banding():
    with pytest.raises(ValueError, match="as low as"):
        setsketch.registers_per_band(0.01)
