import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from partpulse.llm.simhash import (
    hamming_distance,
    hamming_groups,
    estimate_cosine_similarity,
    with_fingerprint,
)
from partpulse.llm.words import mix64, word_shingles
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    prose,
)
from tests.support import frame


def vote_bit_by_bit(text):
    shingles = word_shingles(pa.array([text], pa.string()), 5)
    votes = np.zeros(128)
    for first_hash, second_hash, count in zip(
        shingles.hashes, mix64(shingles.hashes), shingles.counts
    ):
        bits = np.unpackbits(np.array([first_hash, second_hash], "<u8").view(np.uint8))
        votes += np.where(bits, 1, -1) * int(count).bit_length()
    return np.packbits(votes > 0).tobytes().hex()


def compute_fingerprints(spark, texts):
    docs = documents(spark, texts).withColumn("fingerprint", lit(0))
    return [
        row.fingerprint for row in with_fingerprint(docs).orderBy("doc_id").collect()
    ]


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(random.Random(n), n, "ab") for n in (3, 50, 2_000)),
    ] * 2
    fingerprints = compute_fingerprints(spark, texts)
    assert fingerprints == list(map(vote_bit_by_bit, texts))
    assert fingerprints[0] == fingerprints[1] == "0" * 32


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    rng = random.Random(1)
    text = prose(rng, 5_000)
    unrelated_text = prose(rng, 5_000)
    half = len(text) // 2
    variants = [
        text,
        replace_random_words(rng, text, 30),
        text[:half] + unrelated_text[:half],
        unrelated_text,
    ]
    fingerprints = compute_fingerprints(spark, variants)
    pairs_df = frame(
        spark, [(fingerprints[0], fp) for fp in fingerprints], a="string", b="string"
    )
    metrics_df = pairs_df.select(
        hamming_distance("a", "b"), estimate_cosine_similarity("a", "b")
    )
    distances, similarities = zip(*metrics_df.collect())
    assert list(distances) == [
        (int(fingerprints[0], 16) ^ int(fp, 16)).bit_count() for fp in fingerprints
    ]
    assert similarities[0] == 1 and similarities == pytest.approx(
        (1, 0.97, 0.5, 0), abs=0.25
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "bucket_rows"), [(6, 8, 2048), (3, 5, 16), (0, 1, 4)]
)
def test_hamming_groups_match_brute_force(spark, radius, blocks, bucket_rows):
    rng = random.Random(2)
    centres = [rng.getrandbits(128) for _ in range(30)]
    values = [
        centre ^ sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 8)))
        for centre in centres * 8 + centres[:1] * 200
    ]
    pairs = combinations(enumerate(values), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= radius]
    component_ids = reference_connected_components(list(range(len(values))), edges)
    rows = [(i, f"{value:032x}") for i, value in enumerate(values)]
    edge_case_rows = [rows[0], (None, "f" * 32), (-1, None)]
    df = frame(spark, rows + edge_case_rows, doc_id="bigint", fingerprint="string")
    result_df = hamming_groups(df, radius, blocks, bucket_rows=bucket_rows)
    assert sorted(result_df.collect()) == sorted(
        {(fp, component_ids[i]) for i, fp in rows}
    )


def test_handles_empty_input(spark):
    assert hamming_groups(with_fingerprint(documents(spark, []))).collect() == []
