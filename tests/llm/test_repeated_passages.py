import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskengine.llm.repeated_passages import SHARD_BYTES, remove_repeats, find_repeats
from riskengine.llm.shards import Sharding
from riskengine.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import to_records, values


def assert_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    suffixes = [b"", *(text[offset:] for offset in suffix_array)]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)
)
def test_suffix_and_lcp_arrays_match_reference_for_short_texts(text):
    assert_suffix_and_lcp_arrays(text)


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 700,
        b"ab" * 500 + b"a",
        bytes(Random(1).choices(b"ab", k=6000)),
        3 * prose(250, 1).encode(),
    ],
    ids=["one byte", "periodic", "two bytes", "prose"],
)
def test_suffix_and_lcp_arrays_match_reference_for_long_texts(text):
    assert_suffix_and_lcp_arrays(text)


def reference_remove_repeats(texts: list[str | None], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if data[offset : offset + window_size] in seen:
                repeat_mask[offset : offset + window_size] = b"\x01" * window_size
            seen.add(data[offset : offset + window_size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\x01+", repeat_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, repeat_mask) if not masked),
            )
        )
    return results


def collect_repeats(docs, *options) -> list[tuple]:
    return [
        tuple(row.values())
        for row in to_records(find_repeats(docs, *options).orderBy("doc_id"))
    ]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1500])
def test_repeated_spans_match_reference(spark_without_broadcast, shard_bytes):
    rng, long_text = Random(10), prose(24_000, "long")
    digits = "".join(rng.choices("0123456789", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[115_000:135_000],
        f"{prose(23_000, 'other')} {long_text[:700]}",
        "ab " * 200,
    ]
    texts += [
        f"<{digits[:99]}>",
        f"[{digits[:99]}]",
        f"<{digits[100:200]}>",
        digits[100:200],
    ]
    texts += [
        digits[200:260],
        digits[260:320],
        digits[200:320],
        "q" * 100,
        "r" * 101,
        "z" * 150,
    ]
    passages = [prose(rng.randint(5, 60), f"passage {index}") for index in range(6)]
    for index in range(80):
        parts = [
            rng.choice([*passages, prose(9, f"{index} {part}")]) for part in range(4)
        ]
        texts.append(" ".join(part[rng.randrange(8) :] for part in parts))
    texts += texts[-10:]
    rng.shuffle(texts)
    docs = documents(spark_without_broadcast, list(enumerate(texts)))
    assert collect_repeats(docs, 100, shard_bytes) == reference_remove_repeats(
        texts, 100
    )


def test_anchor_pass_prunes_most_windows_in_large_near_duplicate_group(
    spark, monkeypatch
):
    base_text = prose(500, "family")
    texts = [
        f"{base_text[:offset]}#{base_text[offset:]}"
        for offset in range(0, len(base_text), 15)
    ]
    original_runs, window_counts = Sharding.runs, []

    def spy_runs(sharding, chunks_df):
        window_counts.append(
            chunks_df.selectExpr("sum(length(content) - 99)").first()[0]
        )
        return original_runs(sharding, chunks_df)

    monkeypatch.setattr(Sharding, "runs", spy_runs)
    assert collect_repeats(
        documents(spark, list(enumerate(texts))), 100, 200_000
    ) == reference_remove_repeats(texts, 100)
    anchor_pass_count, window_pass_count = window_counts
    assert window_pass_count < anchor_pass_count / 10


def test_short_windows_over_small_alphabet_match_reference(spark):
    rng = Random(11)
    texts = ["".join(rng.choices("abé", k=rng.randrange(80))) for _ in range(60)]
    assert collect_repeats(
        documents(spark, list(enumerate(texts))), 9, 200
    ) == reference_remove_repeats(texts, 9)


def test_remove_repeats_preserves_utf8_boundaries_and_all_rows(spark):
    passage_a, passage_b = (
        "".join(Random(seed).choices("abcdef", k=120)) for seed in (1, 2)
    )
    # In UTF-8, "é" and "ǩ" share their last byte, and "à" and "á" share their first.
    rows = [
        (1, f"é{passage_a}à"),
        (1, f"é{passage_a}à"),
        (2, f"ǩ{passage_a}á"),
        (3, None),
    ]
    rows += [(4, passage_b), (5, passage_b), (None, f"{passage_b}!")]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        *rows[:2],
        (2, "ǩá"),
        *rows[3:5],
        (5, ""),
        (None, "!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_repeats(documents(spark, [])) == []
