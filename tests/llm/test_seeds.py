"""Test shared seeds against a reference implementation, and the packing of records for shuffles."""

from collections import defaultdict
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import create_df, rows
from tests.llm.corpora import generate_text
from wordtide.llm.parcels import pack, unpack
from wordtide.llm.seeds import (
    SharedSeeds,
    unpack_seeds,
    map_seed_lists,
    filter_seeds_by_spans,
)
from wordtide.llm.spans import SPANS_TYPE


def test_pack_batches_records_into_few_rows():
    values = np.arange(10_000)
    buckets, _, payloads = pack(values % 4, (-values, values), "qi")
    assert len(payloads) == 40
    negated, original = unpack(
        [
            payload
            for bucket, payload in zip(buckets, payloads, strict=True)
            if bucket == 3
        ],
        "qi",
    )
    assert original.tolist() == (-negated).tolist() == list(range(3, 10_000, 4))


def test_each_shared_seed_is_joined_to_its_first_occurrence(spark, at_scale):
    rng = Random(0)
    occurrences_by_seed = defaultdict(list)
    texts = {
        key: rng.choices("aaaabcdefghijklm", k=rng.randrange(12))
        for key in range(-20, 60)
    }
    for key, words in texts.items():
        for position in range(len(words) - 1):
            occurrences_by_seed[words[position], words[position + 1]].append(
                (key, position)
            )
    expected = [
        (*occurrence, *group[0])
        for group in occurrences_by_seed.values()
        if group[0][0] != group[-1][0]
        for occurrence in group
    ]
    docs_df = create_df(
        spark,
        "key long, text string",
        [(key, " ".join(words)) for key, words in texts.items()],
    )
    schema = "key long, position int, source long, source_position int"
    assert rows(
        SharedSeeds(docs_df, 2).map_documents(lambda hits: hits.columns, schema)
    ) == sorted(expected)


def test_duplicate_document_seeds_compress_to_under_one_byte_each(spark):
    docs_df = create_df(
        spark,
        "key long, text string",
        [(key, generate_text(1, 2003)) for key in range(3)],
    )
    num_seeds, num_bytes = (
        SharedSeeds(docs_df, 4)
        .lists.agg(F.sum("count"), F.sum(F.length("strips")))
        .first()
    )
    assert num_bytes < num_seeds == 6000


def test_lists_all_occurrences_of_selected_seeds(spark):
    def get_seed_positions(seed_lists):
        row, position, _ = unpack_seeds(seed_lists)
        return seed_lists["key"].take(row), position

    rng = Random(0)
    spans_by_key = {-1: [(0, 3), (60, 70)], 4: [(127, 129)], 7: [(150, 199)]}
    texts = {
        key: rng.choices("abcdefghijklmnopqrstuvwxyz", k=200) for key in range(-2, 7)
    }
    texts[7] = texts[-2][7:] + texts[0][:7]
    seeds = {
        (key, i): tuple(words[i : i + 2])
        for key, words in texts.items()
        for i in range(199)
    }
    selected_seeds = {
        seeds[key, i]
        for key, spans in spans_by_key.items()
        for span in spans
        for i in range(*span)
    }
    selected_seeds = {
        seed
        for seed in selected_seeds
        if len({key for (key, _), other in seeds.items() if other == seed}) > 1
    }
    shared_seeds = SharedSeeds(
        create_df(
            spark,
            "key long, text string",
            [(key, " ".join(texts[key])) for key in texts],
        ),
        2,
    )
    seed_lists_df = filter_seeds_by_spans(
        shared_seeds.lists.join(
            create_df(spark, f"key long, spans {SPANS_TYPE}", spans_by_key.items()),
            "key",
        ),
        "spans",
    )
    occurrences_df = map_seed_lists(
        shared_seeds.occurrences(seed_lists_df),
        get_seed_positions,
        "key long, position int",
    )
    assert rows(occurrences_df) == sorted(
        occurrence for occurrence, seed in seeds.items() if seed in selected_seeds
    )
