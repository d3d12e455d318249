"""Test encoding, packing and token files against reference tokenization of the full texts."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskengine.llm import tokenizing
from riskengine.llm.packing import pack_sequences
from riskengine.llm.token_files import read_token_files, write_token_files
from riskengine.llm.tokenizing import EOS_TOKEN_ID, VOCABULARY_FILE, Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    vocabulary_path,
)
from tests.support.compare import to_records, values

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(6000, "long"),
    *(prose(7 * size, size) for size in range(40)),
]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memo_bytes", [tokenizing.MEMO_BYTES, 2000])
def test_word_cache_does_not_change_token_ids(name, memo_bytes, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", memo_bytes)
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 5000)
    batch = pa.record_batch(
        {"doc_id": range(len(TEXTS)), "text": [text or "" for text in TEXTS]}
    )
    encoded_batches = Encoder(vocabulary_path(name)).encode(
        iter([batch, batch[:0], batch])
    )
    actual = [
        ids.tolist()
        for encoded in encoded_batches
        for ids in np.split(encoded.ids, encoded.offsets[1:-1])
    ]
    assert actual == 2 * [reference_token_ids(text, name) for text in TEXTS]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("aBsÀßÿíJ×µ.,;!?'<|>1 \n\xa0\u030c\u0338", max_size=30) | st.text(),
        min_size=1,
    )
)
def test_fast_paths_match_reference_for_mixed_case_accents_and_punctuation(
    encoder, texts
):
    [encoded] = encoder.encode(
        iter([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])
    )
    assert encoded.ids.tolist() == [
        token for text in texts for token in reference_token_ids(text)
    ]


def test_documents_split_losslessly_into_power_of_two_sequences(spark, encoder):
    sequences_by_doc = defaultdict(list)
    for row in to_records(
        pack_sequences(documents(spark, list(enumerate(TEXTS))), encoder).orderBy(
            "start"
        )
    ):
        sequences_by_doc[row["doc_id"]].append(row)
    for doc_id, text in enumerate(TEXTS):
        ids, sequences = reference_token_ids(text), sequences_by_doc[doc_id]
        remainder_lengths = [
            1 << bit for bit in range(11, -1, -1) if len(ids) >> bit & 1
        ]
        assert [row["length"] for row in sequences] == [4096] * (
            len(ids) // 4096
        ) + remainder_lengths
        assert [
            token for row in sequences for token in unpack_token_ids(row["ids"])
        ] == ids
        for row in sequences:
            assert (
                unpack_token_ids(row["ids"])
                == ids[row["start"] : row["start"] + row["length"]]
            )
            assert (row["doc_tokens"], 1 << row["bucket"]) == (len(ids), row["length"])


def test_sequences_are_numbered_by_bucket_and_fill_their_batches(
    spark_without_broadcast, encoder
):
    docs = documents(spark_without_broadcast, list(enumerate(TEXTS)))
    rows = values(
        pack_sequences(docs, encoder, 64, 128), "sequence_id", "length", "batch"
    )
    assert [sequence_id for sequence_id, _, _ in rows] == list(range(len(rows)))
    assert rows == sorted(rows, key=lambda row: (-row[1], row[2]))
    batch_sizes = Counter((length, batch) for _, length, batch in rows)
    for (length, batch), size in batch_sizes.items():
        assert (
            size * length == 128
            if (length, batch + 1) in batch_sizes
            else size * length <= 128
        )


def test_packing_handles_null_ids_duplicates_and_empty_input(spark, encoder):
    packed_df = pack_sequences(
        documents(spark, [(None, None), (1, ""), (1, "")]), encoder
    )
    assert [
        (doc_id, unpack_token_ids(ids))
        for doc_id, ids in values(packed_df, "doc_id", "ids")
    ] == [
        (1, [EOS_TOKEN_ID]),
        (1, [EOS_TOKEN_ID]),
        (None, [EOS_TOKEN_ID]),
    ]
    assert values(packed_df, "sequence_id") == [0, 1, 2]
    assert pack_sequences(documents(spark, []), encoder).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), encoder, max_tokens=3000)


@pytest.mark.parametrize("end_id, token_type", [(EOS_TOKEN_ID, "<u2"), (70_000, "<u4")])
def test_token_files_store_corpus_in_doc_id_order(spark, tmp_path, end_id, token_type):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows[::-1]), str(output_dir), Encoder(end_id=end_id), shards=5
    )

    expected = [reference_token_ids(text, end_id=end_id) for _, text in rows]
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    stored = to_records(read_token_files(spark, str(output_dir)).orderBy("start"))
    assert [
        (row["doc_id"], row["start"], row["n_tokens"], unpack_token_ids(row["ids"]))
        for row in stored
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]

    shards = pq.read_table(output_dir / "manifest").sort_by("shard").to_pylist()
    assert len(shards) > 1
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard['name']}.tokens", token_type, "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")
        assert tokens[: offsets[1]].tolist() == expected[shard["documents_before"]]
        assert (shard["tokens_before"], len(tokens)) == (
            starts[shard["documents_before"]],
            offsets[-1],
        )


def test_orphan_files_are_ignored_and_committed_corpus_is_not_overwritten(
    spark, encoder, tmp_path
):
    (tmp_path / "shard-000000-lost.tokens").write_bytes(bytes(10))
    write_token_files(documents(spark, [(1, "only")]), str(tmp_path), encoder)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(2, "other")]), str(tmp_path), encoder)
    assert values(read_token_files(spark, str(tmp_path)), "doc_id", "start") == [(1, 0)]


def test_empty_input_writes_empty_corpus(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
